"""Business rules as configuration.

Every keyword list, alias map and threshold used by the cleansing and report
jobs lives here, so a deployment can change the rules without touching the
operators.  Keyword rules are *ordered*: the first rule whose keywords match
wins.  Matching is a case-insensitive substring test on the cell text.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Text that counts as "no value" in free-text cells (compared lower-cased).
NULL_LIKE_TEXT = ("", "nan", "none", "(not set)", "not set", "-")

# Text that counts as "no value" in the courier handoff cell (lower-cased).
NULL_LIKE_HANDOFF = ("", "nan", "nat", "none", "(not set)", "not set", "-")

# Code cells that count as empty (compared upper-cased).
NULL_LIKE_CODE = ("", "NAN", "NONE", "NULL", "-")

# Arabic-Indic digits U+0660..U+0669, then Persian digits U+06F0..U+06F9,
# each mapped to the ASCII digit of the same value.
EASTERN_DIGITS = "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "01234567890123456789"

# Brand code aliases (after upper-casing and dropping characters outside A-Z0-9_).
BRAND_ALIASES = {
    "MADNESSANDDESIRE": "MAD",
    "MADNESS": "MAD",
    "TORTAANDMORE": "TORTA",
    "LEMOLIN": "LEMOULIN",
    "LEMOULINBAKERY": "LEMOULIN",
}

# Brand inferred from store text when the code cell is empty, ordered.
BRAND_KEYWORDS = (
    ("MAD", ("madness", "مادنيس", "مادنس")),
    ("TORTA", ("torta", "تورتا")),
    ("LEMOULIN", ("le moulin", "lemoulin", "لومولا", "لومولين", "لو مولان")),
    ("MIZZLE", ("mizzle", "مزل", "ميزّل")),
)

# Display names of the known brand codes.
BRAND_NAMES = {
    "MAD": "MAD",
    "TORTA": "Torta and More",
    "LEMOULIN": "Le Moulin",
    "MIZZLE": "Mizzle",
}

# Branch code aliases (after upper-casing and turning other character runs into "_").
BRANCH_ALIASES = {
    "ALARD": "AL_ARID",
    "ALARID": "AL_ARID",
    "ARID": "AL_ARID",
    "ALWOROOD": "AL_WOROOD",
    "WOROOD": "AL_WOROOD",
    "RAWDAH": "RAWDA",
    "QURTUBAH": "QURTUBA",
    "URAIJAA": "URAIJA",
    "UREJHA": "URAIJA",
}

# Arabic display names of the known branch codes.
BRANCH_NAMES = {
    "AQIQ": "العقيق",
    "QURTUBA": "قرطبة",
    "RAWDA": "الروضة",
    "URAIJA": "عريجاء",
    "AL_ARID": "العارض",
    "AL_WOROOD": "الورود",
}

# Branch inferred from store text, ordered; unmatched text goes to the default branch.
BRANCH_KEYWORDS = (
    ("QURTUBA", ("قرطبة", "قرطبه", "qurtuba", "qortoba", "qurtobah")),
    ("URAIJA", ("عريجا", "uraija", "urejha")),
    ("RAWDA", ("روضة", "روضه", "rawda")),
    ("AL_ARID", ("عارض", "arid")),
    ("AL_WOROOD", ("ورود", "worood")),
    ("AQIQ", ("عقيق", "aqiq", "madness", "مادنيس", "مادنس")),
)

# Canonical fillings, ordered.  Lemon Raspberry sits second, after Vanilla Sprinkles: it needs
# "lemon" with any raspberry word, or either lemon word with an Arabic raspberry word.
FILLING_KEYWORDS = (
    ("Vanilla Sprinkles", ("sprinkles", "سبرينكلز")),
    ("Vanilla", ("vanilla", "فانيلا")),
    ("Chocolate", ("chocolate", "شوكولات", "تشوكلت")),
    ("Mango", ("mango", "مانجو")),
    ("Oreo", ("oreo", "أوريو", "اوريو")),
)
LEMON_WORDS = ("lemon", "ليمون")
RASPBERRY_WORDS = ("raspberry", "رازبيري", "رسبيري")
LEMON_RASPBERRY = "Lemon Raspberry"

# Status keywords.
CANCELLED_KEYWORDS = ("cancel", "ملغي", "ملغاة", "رفض")
COMPLETED_KEYWORDS = (
    "delivered", "complete", "done", "closed", "finished", "picked up",
    "تم التوصيل", "تم التسليم", "تم الاستلام", "مكتمل", "منتهي", "مغلق",
)

# Add-on categories from the product name, ordered.
ADDON_KEYWORDS = (
    ("Candles", ("candle", "شموع", "شمعة")),
    ("Balloons", ("balloon", "helium", "بالون", "هيليوم")),
    ("Gift Cards", ("card", "كرت", "بطاقة")),
    ("Night Stars", ("stars", "نجوم")),
    ("Toppers", ("topper", "توبير")),
)

# Seasonal campaigns from the product name, ordered; the rest is General.
CAMPAIGN_KEYWORDS = (
    ("Father's Day", ("father", "dad", "عيد الأب", "عيد الاب", "بابا")),
    ("Birthday", ("birthday", "بيرثداي", "ميلاد")),
    ("Graduation", ("graduation", "تخرج")),
    ("Eid", ("eid", "عيد")),
    ("New Year", ("new year", "نيو يير")),
    ("Valentine", ("valentine", "love", "الحب")),
    ("Gender Reveal", ("gender reveal", "تحديد الجنس")),
)

# Follow-up reasons found in note plus product; every reason that matches is kept, in this order.
# "phone" and "long_note" are computed rules and sit in their fixed places.
FOLLOW_UP_KEYWORDS = (
    ("photo", ("photo", "picture", "image", "صورة", "الصوره")),
    ("contact", ("contact", "call", "whatsapp", "text me", "تواصل", "اتصال", "واتساب", "جوال")),
    ("phone", ()),
    ("writing", ("write", "writing", "اكتب", "كتابة", "العبارة")),
    ("design", ("draw", "design", "color", "hearts", "match", "تعديل", "تصميم", "لون", "قلوب", "ارسم")),
    ("sensitive", ("problem", "wrong", "mistake", "خطأ", "مشكلة", "مو نفس")),
    ("long_note", ()),
)

# Note topics of the notes-keyword report, matched on the note only.
NOTE_TOPICS = (
    ("photo", ("photo", "picture", "image", "صورة", "الصوره")),
    ("contact", ("contact", "call", "whatsapp", "text", "تواصل", "اتصال", "واتساب")),
    ("writing", ("write", "writing", "اكتب", "كتابة", "العبارة")),
    ("design", ("draw", "design", "color", "hearts", "تعديل", "تصميم", "لون", "قلوب")),
    ("problem", ("problem", "wrong", "mistake", "خطأ", "مشكلة", "غلط")),
)

# Allowed follow-up states of the action list.
FOLLOW_UP_STATES = (
    "not started", "contacted", "awaiting photo", "photo received",
    "sent to production", "prepared", "ready", "problem",
)

# Saudi mobile patterns in priority order, on text with spaces, hyphens and brackets removed.
PHONE_PATTERNS = (r"\+?9665\d{8}", r"05\d{8}", r"5\d{8}")


@dataclass(frozen=True)
class Rules:
    """All cleansing rules in one immutable bundle."""

    brand_aliases: dict = field(default_factory=lambda: dict(BRAND_ALIASES))
    brand_keywords: tuple = BRAND_KEYWORDS
    brand_names: dict = field(default_factory=lambda: dict(BRAND_NAMES))
    branch_aliases: dict = field(default_factory=lambda: dict(BRANCH_ALIASES))
    branch_names: dict = field(default_factory=lambda: dict(BRANCH_NAMES))
    branch_keywords: tuple = BRANCH_KEYWORDS
    # Branch given to text no keyword matches; None labels such lines unknown.
    default_branch: str | None = "AQIQ"
    filling_keywords: tuple = FILLING_KEYWORDS
    cancelled_keywords: tuple = CANCELLED_KEYWORDS
    completed_keywords: tuple = COMPLETED_KEYWORDS
    addon_keywords: tuple = ADDON_KEYWORDS
    campaign_keywords: tuple = CAMPAIGN_KEYWORDS
    follow_up_keywords: tuple = FOLLOW_UP_KEYWORDS
    note_topics: tuple = NOTE_TOPICS
    long_note_chars: int = 90
    # Local wall clock of the business; offsets in the data are converted to it.
    time_zone: str = "Asia/Riyadh"
    # A bare handoff time more than this many minutes before pickup belongs to the next day.
    handoff_rollover_minutes: int = 360

    def __hash__(self):
        return id(self)


DEFAULT_RULES = Rules()

# Labels the engine emits for placeholders.
UNNAMED_PRODUCT = "unnamed_product"
UNSPECIFIED = "unspecified"
NO_TIME = "no_time"
NO_DATE = "no_date"
UNKNOWN_BRANCH = "unknown_branch"
MAIN_CATEGORY = "main"
GENERAL_CAMPAIGN = "General"
NO_BRAND_KEY = "NO_BRAND"
NO_BRANCH_KEY = "NO_BRANCH"


@dataclass(frozen=True)
class FilterSpec:
    """Selection applied to cleansed lines before orders are rolled up.

    An empty tuple means no filter on that field.  Undated lines pass every
    date filter.  Cancelled lines are dropped unless ``include_cancelled``.
    """

    brands: tuple = ()
    date_from: _dt.date | None = None
    date_to: _dt.date | None = None
    branches: tuple = ()
    statuses: tuple = ()
    fillings: tuple = ()
    campaigns: tuple = ()
    include_cancelled: bool = False
    search: str = ""


@dataclass(frozen=True)
class LatenessPolicy:
    """Clock and thresholds for grading order lateness (minutes)."""

    as_of: _dt.datetime
    grace: int = 10
    risk: int = 30
    # Limits tested before grace: above ``critical_after`` is critical, above ``medium_after`` medium.
    critical_after: int = 60
    medium_after: int = 15

    def __post_init__(self):
        if not 0 <= self.grace <= 120:
            raise ValueError("grace must be between 0 and 120 minutes")
        if not 5 <= self.risk <= 180:
            raise ValueError("risk must be between 5 and 180 minutes")
