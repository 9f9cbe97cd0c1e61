"""Text cleaning, tokenizing and term expressions.

Two cleaning modes exist because posts were historically cleaned two ways:

* strip first: delete noise, replace non-letters, then lower-case and trim.
  Upper-case ``RT`` is deleted anywhere (``START`` becomes ``sta``) and NULL
  stays NULL.
* lower first: NULL becomes ``''``, lower-case and trim control characters and
  spaces, then delete noise. ``rt`` survives, upper-case links are deleted,
  and an edge space can remain.

Noise is, in one left-to-right pass: ``RT``, ``@`` or ``http`` with the
non-white-space run after it, hyphens, apostrophes, colons, full stops and
every non-ASCII character. Nothing is put in their place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsift.functions.stopwords import ENGLISH_STOP_WORDS

# White space as the cleaning rules define it: space, tab, LF, VT, FF, CR.
WHITE_SPACE_CLASS = r"[ \t\n\x0B\f\r]"
NON_WHITE_SPACE_CLASS = r"[^ \t\n\x0B\f\r]"

# Deleted outright, leaving no gap. The lookahead names every character that noise can begin with, so
# that most letters are passed over after one test instead of five.
NOISE_PATTERN = (
    r"(?=[R@h\-':.\x{80}-\x{10FFFF}])"
    r"(?:RT|@" + NON_WHITE_SPACE_CLASS + r"+|http" + NON_WHITE_SPACE_CLASS + r"+|[-':.]|[^\x00-\x7F])"
)
# Every run of non-letters becomes one space.
NON_LETTER_RUN = r"[^a-zA-Z]+"
# Characters at or below U+0020 at either end.
EDGE_CONTROL = "".join(map(chr, range(0x21)))


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_noise(c: Column | str) -> Column:
    """Steps shared by both modes: delete noise, then letters-only with single spaces."""
    return F.regexp_replace(F.regexp_replace(_as_col(c), NOISE_PATTERN, ""), NON_LETTER_RUN, " ")


def clean_strip_first(c: Column | str) -> Column:
    """Strip noise, then lower-case and trim spaces. NULL stays NULL."""
    return F.trim(F.lower(strip_noise(c)))


def clean_lower_first(c: Column | str) -> Column:
    """NULL to '', lower-case, trim control characters and spaces, then strip noise."""
    lowered = F.btrim(F.lower(F.coalesce(_as_col(c), F.lit(""))), F.lit(EDGE_CONTROL))
    return strip_noise(lowered)


def clean(c: Column | str, mode: str) -> Column:
    if mode == "strip_first":
        return clean_strip_first(c)
    if mode == "lower_first":
        return clean_lower_first(c)
    raise ValueError(f"unknown cleaning mode {mode!r}")


def tokenize(c: Column | str) -> Column:
    """Split on white-space runs, lower-case, drop empty tokens. NULL gives []."""
    parts = F.split(F.lower(F.coalesce(_as_col(c), F.lit(""))), r"\s+")
    return F.filter(parts, lambda t: t != F.lit(""))


def remove_stop_words(c: Column | str, stop_words: list[str] | None = None) -> Column:
    """Drop stop words (case-insensitive), keeping order and repeats."""
    words = [w.lower() for w in (stop_words or ENGLISH_STOP_WORDS)]
    return F.filter(_as_col(c), lambda t: ~F.lower(t).isin(words))


def ngrams(c: Column | str, n: int = 2) -> Column:
    """Space-joined runs of exactly ``n`` consecutive terms; [] when fewer than n.

    Built from ``n`` shifted slices zipped together, so the input array is
    evaluated a fixed number of times rather than once per element (a lambda
    that indexes the array would re-evaluate it for every output element).
    """
    arr = _as_col(c)
    if n == 1:
        return arr
    length = F.greatest(F.size(arr) - F.lit(n - 1), F.lit(0))
    shifted = [F.slice(arr, F.lit(k + 1), length) for k in range(n)]
    zipped = F.arrays_zip(*shifted)
    grams = F.transform(zipped, lambda s: F.concat_ws(" ", *[s.getField(str(k)) for k in range(n)]))
    return F.when(F.size(arr) >= n, grams).otherwise(F.array().cast("array<string>"))


def terms(c: Column | str, mode: str = "lower_first") -> Column:
    """Clean, tokenize and drop stop words in one expression."""
    return remove_stop_words(tokenize(clean(c, mode)))


def lower_hashtags(entities: Column | str) -> Column:
    """Lower-cased hashtag entity texts in order, repeats and NULL elements kept."""
    tags = _as_col(entities).getField("hashtags")
    return F.coalesce(F.transform(tags, lambda h: F.lower(h.getField("text"))),
                      F.array().cast("array<string>"))


def entity_urls(entities: Column | str) -> Column:
    """Link entity URLs as given, in order."""
    urls = _as_col(entities).getField("urls")
    return F.coalesce(F.transform(urls, lambda u: u.getField("url")), F.array().cast("array<string>"))


def non_null_elements(c: Column | str) -> Column:
    return F.filter(_as_col(c), lambda t: t.isNotNull())
