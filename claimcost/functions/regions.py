"""Region groups: free-text address rules and the 1-4 reporting code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address rules, in the order they are tried (the first match wins): the
# region group, its reporting code and the case-insensitive LIKE patterns
# that select it.  Each pattern is matched anywhere in the text ("%p%"),
# and "%" inside a pattern stands for any run of characters.
ADDRESS_REGION_RULES = (
    ("Москва и область", 1, ("москва", "московская обл", "мо,", "мо ")),
    ("Санкт-Петербург и область", 2, ("санкт-п", "санкт п", " спб", "ленинградская обл")),
    ("Регионы-миллионники", 3, (
        "новосибирск", "свердловская", "екатеринбург", "татарстан", "нижегородская",
        "нижний%новгород", "челябинск", "самар", "башкортостан", "ростов", "омск",
        "красноярск", "воронеж", "перм", "волгоград",
    )),
)
# The group of every other address, including a NULL or empty one.
OTHER_REGION_GROUP = ("Регионы", 4)

# Reporting code of each region group title; any other title has no code.
REGION_CODES = {title: code for title, code, _ in ADDRESS_REGION_RULES}
REGION_CODES[OTHER_REGION_GROUP[0]] = OTHER_REGION_GROUP[1]


def address_region_group(address: Column) -> Column:
    """Region group title of a free-text address (never NULL)."""
    text = F.lower(address)
    expr = None
    for title, _, patterns in ADDRESS_REGION_RULES:
        cond = None
        for p in patterns:
            test = text.like(f"%{p}%")
            cond = test if cond is None else (cond | test)
        # A NULL address makes every test NULL, which falls through.
        expr = F.when(cond, F.lit(title)) if expr is None else expr.when(cond, F.lit(title))
    return expr.otherwise(F.lit(OTHER_REGION_GROUP[0]))


def region_code(group_title: Column) -> Column:
    """1-4 for the four reporting groups; NULL for any other title or NULL."""
    expr = None
    for title, code in REGION_CODES.items():
        cond = group_title == F.lit(title)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")
