"""Readers and conformers that turn exports and database rows into raw order lines."""
