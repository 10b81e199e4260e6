"""Cleansing jobs: raw order lines to the typed, tagged ``items`` table.

``prepare_items`` is one narrow (shuffle-free) plan made of a few staged
``select``s, so every regular expression is evaluated once per cell and the
whole job pipelines inside the scan stage.  The single-step functions expose
each rule on its own for inspection and testing; they are projections of the
same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenlytics import config
from ovenlytics.config import DEFAULT_RULES, Rules
from ovenlytics.functions import schedule as S
from ovenlytics.functions import text as T

# Roles of a raw order line, in export order.  Every role is text; "" is missing.
RAW_ROLES = (
    "order_no", "order_id", "customer", "store_text", "status", "order_total",
    "date_raw", "time_raw", "handoff_raw", "item_id", "dish_id", "product",
    "filling", "filling_price", "note", "unit_price", "discount", "qty",
    "item_total", "brand_code", "branch_code", "source_branch",
)

DECIMAL = "decimal(18,4)"


def with_raw_roles(raw: DataFrame, keep=()) -> DataFrame:
    """Give a raw frame every role (missing ones as ""), nulls as "", and a ``line_seq``.

    A source without a stable line id gets one from ``monotonically_increasing_id``;
    such a frame must be stored before reuse so the ids stay fixed.
    """
    cols = set(raw.columns)
    seq = F.col("line_seq").cast("bigint") if "line_seq" in cols else F.monotonically_increasing_id()
    roles = [T.blank_if_null(F.col(f"`{r}`")).alias(r) if r in cols else F.lit("").alias(r) for r in RAW_ROLES]
    return raw.select(seq.alias("line_seq"), *roles, *keep)


def _code_cell(up: Column) -> Column:
    """Upper-cased code text with null-like values as ""."""
    return F.when(up.isin(list(config.NULL_LIKE_CODE)), F.lit("")).otherwise(up)


def _filling(text: Column, low: Column, rules: Rules) -> Column:
    lemon_raspberry = (
        (low.contains("lemon") & T.contains_any(low, config.RASPBERRY_WORDS))
        | (T.contains_any(low, config.LEMON_WORDS) & T.contains_any(low, config.RASPBERRY_WORDS[1:]))
    )
    first, rest = rules.filling_keywords[:1], rules.filling_keywords[1:]
    return (
        F.when(T.is_null_like(text), F.lit(""))
        .when(T.contains_any(low, first[0][1]), F.lit(first[0][0]))
        .when(lemon_raspberry, F.lit(config.LEMON_RASPBERRY))
        .otherwise(T.first_keyword_rule(low, rest, T.collapse_spaces(text)))
    )


def _reasons(low: Column, has_phone: Column, long_note: Column, rules: Rules) -> Column:
    tags, none = [], F.array().cast("array<string>")
    for label, words in rules.follow_up_keywords:
        if label == "phone":
            cond = has_phone
        elif label == "long_note":
            cond = long_note
        else:
            cond = T.contains_any(low, words)
        tags.append(F.when(cond, F.array(F.lit(label))).otherwise(none))
    return F.concat(*tags) if tags else none


def prepare_items(raw: DataFrame, rules: Rules = DEFAULT_RULES, keep=()) -> DataFrame:
    """Cleanse raw order lines into ``items`` (one row per line, no shuffle).

    ``keep`` names extra input columns (for example a change feed's version) carried through.

    Stages materialise every reused intermediate as a column, so each regular
    expression runs once per cell and generated code stays compact.
    """
    tz = rules.time_zone
    c = F.col
    keep = list(keep)
    lines = with_raw_roles(raw, keep).withColumn(
        "store_text",
        F.when(T.strip(c("store_text")) != "", c("store_text")).otherwise(c("source_branch")))

    # Stage 1: stripped, ASCII-digit text.
    s1 = lines.select(
        *keep, "line_seq", "order_no", "order_id", "customer", "store_text", "item_id", "dish_id",
        "product", "filling", "note", "discount", "date_raw", "time_raw", "handoff_raw",
        T.strip(c("status")).alias("status_text"),
        *[T.without_commas(T.ascii_digits(n)).alias(f"_{n}")
          for n in ("order_total", "item_total", "unit_price", "filling_price", "qty")],
        T.ascii_digits("date_raw").alias("d"),
        T.ascii_digits("time_raw").alias("t"),
        T.ascii_digits("handoff_raw").alias("h"),
        T.collapse_spaces(c("product")).alias("_product"),
        T.strip(c("filling")).alias("_filling"),
        F.length(T.strip(c("note"))).alias("_note_len"),
        F.lower(T.collapse_spaces(T.ascii_digits("store_text"))).alias("_store_low"),
        T.compact_for_phone(F.concat_ws(" ", c("note"), c("customer"))).alias("_contact"),
        _code_cell(F.upper(T.ascii_digits("brand_code"))).alias("_brand_up"),
        _code_cell(F.upper(T.ascii_digits("branch_code"))).alias("_branch_up"),
    )

    # Stage 2: numbers, names, codes and flags.
    s2 = s1.select(
        "*",
        *[T.amount_of(c(f"_{n}")).alias(n) for n in ("order_total", "item_total", "unit_price", "filling_price")],
        T.quantity_of(c("_qty")).alias("qty"),
        F.when(T.is_null_like(c("_product")), F.lit(config.UNNAMED_PRODUCT)).otherwise(c("_product")).alias("product_n"),
        F.lower(c("_filling")).alias("_filling_low"),
        F.regexp_replace(c("_brand_up"), "[^A-Z0-9_]+", "").alias("_brand_clean"),
        F.regexp_replace(F.regexp_replace(c("_branch_up"), "[^A-Z0-9_]+", "_"), "^_+|_+$", "").alias("_branch_clean"),
        T.first_keyword_rule(c("_store_low"), rules.brand_keywords, "").alias("_brand_text"),
        T.first_keyword_rule(c("_store_low"), rules.branch_keywords,
                             rules.default_branch if rules.default_branch else "").alias("_branch_text"),
        T.first_phone(c("_contact")).alias("phone"),
        T.is_null_like(c("h"), config.NULL_LIKE_HANDOFF).alias("_h_null"),
    )

    # Stage 3: schedule cells parsed; tags from the normalised names.
    s3 = S.with_cells(s2, {"dp": "d"}, {"tp": "t", "hp": "h"}, tz)
    brand_alias = T.map_lookup(c("_brand_clean"), rules.brand_aliases, c("_brand_clean"))
    s3 = s3.select(
        "*",
        _filling(c("_filling"), c("_filling_low"), rules).alias("filling_n"),
        F.when(brand_alias == "", c("_brand_text")).otherwise(brand_alias).alias("brand_code_n"),
        T.map_lookup(c("_branch_clean"), rules.branch_aliases, c("_branch_clean")).alias("_branch_cell"),
        F.lower(T.strip(F.concat_ws(" ", c("note"), c("product_n")))).alias("_follow_low"),
        F.lower(c("product_n")).alias("_product_low"),
        F.lower(F.when(c("status_text") == "", F.lit(config.UNSPECIFIED)).otherwise(c("status_text"))).alias("_status_low"),
    )

    # Stage 4: repaired date and time text (merged or swapped cells split apart), branch names.
    case1 = c("tp").isNotNull()
    case2 = ~case1 & c("dp").isNotNull()
    # A bare time written without seconds is normalised to h:mm AM; other text is kept.
    short_clock = F.when(~c("tp_secs"), c("tp_clk"))
    default_time = F.coalesce(S.fmt_clock_12h(short_clock), c("t"))
    name_code = F.when(c("_branch_cell").isin(list(rules.branch_names)), c("_branch_cell")).otherwise(c("_branch_text"))
    s4 = s3.select(
        "*",
        F.when(case1, F.coalesce(S.iso_date(c("dp")), S.iso_date(c("tp"))))
        .when(case2, S.iso_date(c("dp"))).otherwise(c("d")).alias("date_text"),
        F.when(case1, S.fmt_12h(c("tp")))
        .when(case2 & c("dp_clock"), S.fmt_12h(c("dp")))
        .otherwise(default_time).alias("time_text"),
        F.when(case1, F.coalesce(c("dp"), c("tp")).cast("date"))
        .when(case2, c("dp").cast("date")).alias("_sched_day"),
        name_code.alias("_name_code"),
        F.when(case1, S.clock_of(c("tp"))).when(case2 & c("dp_clock"), S.clock_of(c("dp")))
        .otherwise(c("tp_clk")).alias("_tt_clk"),
        _reasons(c("_follow_low"), T.compact_for_phone(c("_follow_low")).rlike(config.PHONE_PATTERNS[-1]),
                 c("_note_len") > rules.long_note_chars, rules).alias("reasons"),
    )

    # Stage 5: pickup timestamp (date plus time, else the date at midnight).
    s5 = s4.withColumn("pickup_ts", F.when(c("_sched_day").isNotNull(), S.at_clock(c("_sched_day"), c("_tt_clk"))))

    # Stage 6: courier handoff; a bare time joins the pickup date and may roll to the next day.
    bare = F.when(c("pickup_ts").isNotNull() & c("hp_clk").isNotNull(),
                  S.at_clock(c("pickup_ts").cast("date"), c("hp_clk")))
    s6 = s5.withColumn("_bare", bare)
    rolled = F.when(S.minutes_between(c("pickup_ts"), c("_bare")) < -rules.handoff_rollover_minutes,
                    F.timestamp_add("DAY", F.lit(1), c("_bare"))).otherwise(c("_bare"))
    handoff = F.when(c("_h_null"), F.lit(None)).when(c("hp").isNotNull(), c("hp")).otherwise(rolled)
    brand_code = c("brand_code_n")
    branch_name = T.map_lookup(c("_name_code"), rules.branch_names, F.lit(config.UNKNOWN_BRANCH))
    branch_code = F.when(c("_branch_cell") != "", c("_branch_cell")).otherwise(c("_name_code"))
    base = F.coalesce(F.nullif(T.strip(c("order_id")), F.lit("")), F.nullif(T.strip(c("order_no")), F.lit("")),
                      F.lit(""))
    addon_cat = T.first_keyword_rule(c("_product_low"), rules.addon_keywords, None)
    s6 = s6.select(
        "*",
        handoff.alias("handoff_ts"),
        branch_name.alias("branch_name"),
        branch_code.alias("branch_code"),
        base.alias("_base"),
        addon_cat.alias("_addon"),
    )
    order_key = F.concat_ws(
        "|",
        F.when(brand_code == "", F.lit(config.NO_BRAND_KEY)).otherwise(brand_code),
        F.when(c("branch_code") == "", F.lit(config.NO_BRANCH_KEY)).otherwise(c("branch_code")),
        c("_base"),
    )
    brand = F.when(brand_code == "", F.lit(config.UNSPECIFIED)).otherwise(
        T.map_lookup(brand_code, rules.brand_names, brand_code))
    branch = F.when(brand_code != "", F.concat_ws(" - ", brand_code, c("branch_name"))).otherwise(c("branch_name"))
    out = s6.select(
        *keep, "line_seq",
        order_key.alias("order_key"),
        F.when(T.strip(c("order_no")) == "", c("_base")).otherwise(c("order_no")).alias("order_no"),
        "customer", "store_text", "item_id", "dish_id",
        brand_code.alias("brand_code"), brand.alias("brand"),
        "branch_code", "branch_name", branch.alias("branch"),
        F.when(c("status_text") == "", F.lit(config.UNSPECIFIED)).otherwise(c("status_text")).alias("status"),
        c("product_n").alias("product"), c("filling_n").alias("filling"), "note",
        "qty", "order_total", "item_total", "unit_price", "filling_price", "discount",
        "date_raw", "time_raw", "handoff_raw", "date_text", "time_text",
        ((c("date_text") != c("d")) | (c("time_text") != c("t"))).alias("was_repaired"),
        "pickup_ts", "handoff_ts",
        T.contains_any(c("_status_low"), rules.cancelled_keywords).alias("is_cancelled"),
        T.contains_any(c("_status_low"), rules.completed_keywords).alias("is_completed"),
        c("_addon").isNotNull().alias("is_addon"),
        F.coalesce(c("_addon"), F.lit(config.MAIN_CATEGORY)).alias("addon_category"),
        T.first_keyword_rule(c("_product_low"), rules.campaign_keywords, config.GENERAL_CAMPAIGN).alias("campaign"),
        "phone",
        T.international_phone(c("phone")).alias("phone_intl"),
        "reasons",
    )
    hour = F.hour("pickup_ts")
    return out.select(
        *[x for x in out.columns if x != "reasons"],
        T.chat_link(c("phone_intl")).alias("contact_link"),
        "reasons",
        F.to_date("pickup_ts").alias("pickup_date"),
        hour.alias("pickup_hour"),
        S.hour_label(hour, config.NO_TIME).alias("hour_label"),
        S.hour_range(hour, config.NO_TIME).alias("hour_range"),
        (F.size("reasons") > 0).alias("needs_action"),
    )


def normalize_digits(raw: DataFrame, cols=("qty", "order_total", "item_total", "date_raw", "time_raw")) -> DataFrame:
    """Arabic-Indic and Persian digits to ASCII, null to "", outer white space stripped."""
    lines = with_raw_roles(raw)
    return lines.select("line_seq", *[T.ascii_digits(c).alias(c) for c in cols])


def localize_timestamps(df: DataFrame, cols: dict, rules: Rules = DEFAULT_RULES, key: str = "id") -> DataFrame:
    """Parse date-time text columns; values with an offset become business wall clock.

    ``cols`` maps output names to source text columns.
    """
    out = df.select(key, *[T.ascii_digits(src).alias(f"_{name}") for name, src in cols.items()])
    for name in cols:
        out = S.with_stamp(out, f"_{name}", name, rules.time_zone).drop(f"_{name}", f"{name}_clock")
    return out
