"""Location normalisation as column expressions.

``with_city`` resolves free text to one Finnish city or 'Unknown' by a fixed
cascade; ``normalize_location_simple`` only title-cases the text before the
first comma.  Jobs apply them to the distinct values of a column
and join the mapping back, so each value is normalised once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.text import WS_CLASS, col_, title_case, utrim

# Finnish cities and places recognised as a posting location, in their
# official spelling.
FINNISH_CITIES = [
    "Helsinki", "Espoo", "Tampere", "Turku", "Vantaa", "Oulu", "Kuopio",
    "Jyväskylä", "Lahti", "Pori", "Kouvola", "Joensuu", "Lappeenranta",
    "Hämeenlinna", "Vaasa", "Seinäjoki", "Kajaani", "Roenne", "Rovaniemi",
    "Kerava", "Järvenpää", "Riihimäki", "Mikkeli", "Rauma", "Kaarina",
    "Raisio", "Naantali", "Lohja", "Hyvinkää", "Tuusula", "Kauniainen",
    "Espoonlahti", "Espoonlahden", "Lieto", "Piikkiö", "Teuva", "Ulvila",
    "Kankaanpää", "Paimio", "Turku (Pansio)", "Kangasala", "Kemi",
    "Keuruu", "Varkaus", "Iisalmi", "Metsämaa", "Urjala", "Ähtäri",
]

# Other names of a city (matched case-sensitively) and the official name.
CITY_ALIASES = {
    "Helsingfors": "Helsinki",
    "Åbo": "Turku",
    "Uleåborg": "Oulu",
    "Vapo": "Vaasa",
    "Björneborg": "Pori",
}

# Foreign cities (lowercase): a location that starts with one is not Finnish.
FOREIGN_CITIES = [
    "sofia", "katowice", "fuengirola", "prague", "warsaw", "tallinn",
    "riga", "vilnius", "budapest", "krakow", "oslo", "stockholm",
]

# Placeholders that mean "no location" in the simple clean-up.
LOCATION_PLACEHOLDERS = ["", "Pending", "Unknown"]

_WS = WS_CLASS + "*"
_COUNTRY_SUFFIX = rf"(?iu),?{_WS}Finland{_WS}$"
_KAJAANI_SUFFIX = rf"(?iu),?{_WS}ja{_WS}Kajaani\.?{_WS}$"
_ADDRESS = r"(?iU)\d{5}|\d+\s+\w+\s+(Street|Str|katu|tie)"
_WORD = "[A-ZÄÖÅa-zäöå]+"
_FINNISH_MARKS = "[äöåÄÖÅ]"


def _map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def _city_by_lower(cities: list[str]) -> Column:
    """Lowercased name -> official spelling (the first listed one wins)."""
    m: dict[str, str] = {}
    for c in cities:
        m.setdefault(c.lower(), c)
    return _map(m)


def with_city(
    df: DataFrame,
    src: str,
    dst: str,
    cities: list[str] | None = None,
    aliases: dict[str, str] | None = None,
    foreign: list[str] | None = None,
) -> DataFrame:
    """``df`` plus ``dst``: the one Finnish city or 'Unknown' for free text in ``src``.

    1. NULL or blank gives Unknown.
    2. A trailing 'Finland', then a trailing 'ja Kajaani', is removed (any case).
    3. An address (five digits, or number + word + street word) is replaced by
       its last word that is a city or an alias, if any.
    4. The text is split on commas; the first trimmed part is the primary.
    5. A primary that is an alias (exact case) gives the alias target.
    6. A primary that is a city in any case gives the official spelling.
    7. A foreign primary gives Unknown.
    8. Otherwise the first part that is a city gives it.
    9. A primary with a Finnish letter (ä, ö, å) is kept, title-cased; else Unknown.

    Each step is its own projection, so every intermediate value is computed
    once per row rather than once per reference.
    """
    city_list = FINNISH_CITIES if cities is None else cities
    alias_map = CITY_ALIASES if aliases is None else aliases
    foreign_list = FOREIGN_CITIES if foreign is None else foreign
    by_lower = _city_by_lower(city_list)
    lower_cities = list({c.lower() for c in city_list})
    alias_names = list(alias_map)
    alias_targets = _map(alias_map)
    t = {k: f"_{dst}_{k}" for k in ["blank", "s", "known", "s2", "parts", "primary", "first"]}
    raw = F.col(src)

    stripped = utrim(F.regexp_replace(
        F.regexp_replace(utrim(raw), _COUNTRY_SUFFIX, ""), _KAJAANI_SUFFIX, ""))
    a = df.withColumns({t["blank"]: raw.isNull() | (utrim(raw) == ""), t["s"]: stripped})

    s = F.col(t["s"])
    words = F.regexp_extract_all(s, F.lit(_WORD), 0)
    b = a.withColumn(t["known"], F.try_element_at(
        F.filter(words, lambda w: F.lower(w).isin(lower_cities) | w.isin(alias_names)),
        F.lit(-1)))
    known = F.col(t["known"])
    c = b.withColumn(t["s2"], F.when(s.rlike(_ADDRESS) & known.isNotNull(), known).otherwise(s))

    d = c.withColumn(t["parts"], F.transform(F.split(F.col(t["s2"]), ",", -1), utrim))
    parts = F.col(t["parts"])
    e = d.withColumns({
        t["primary"]: F.get(parts, 0),
        t["first"]: F.get(F.filter(parts, lambda p: F.lower(p).isin(lower_cities)), 0),
    })
    primary, first_city_part = F.col(t["primary"]), F.col(t["first"])
    city = (
        F.when(F.col(t["blank"]), F.lit("Unknown"))
        .when(primary.isin(alias_names), F.try_element_at(alias_targets, primary))
        .when(F.lower(primary).isin(lower_cities), F.try_element_at(by_lower, F.lower(primary)))
        .when(F.lower(title_case(primary)).isin(foreign_list), F.lit("Unknown"))
        .when(first_city_part.isNotNull(), F.try_element_at(by_lower, F.lower(first_city_part)))
        .when(primary.rlike(_FINNISH_MARKS), title_case(primary))
        .otherwise(F.lit("Unknown"))
    )
    return e.withColumn(dst, city).drop(*t.values())


def normalize_location_simple(location: str | Column) -> Column:
    """Text before the first comma, trimmed and title-cased.

    NULL for NULL, '', 'Pending' and 'Unknown', and when nothing is left.
    """
    raw = col_(location)
    t = title_case(utrim(F.substring_index(raw, ",", 1)))
    placeholder = raw.isNull() | raw.isin(LOCATION_PLACEHOLDERS)
    return F.when(placeholder | (t == ""), F.lit(None).cast("string")).otherwise(t)
