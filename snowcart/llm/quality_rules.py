"""Quality rules whose thresholds follow the data.

Each document gets a few measures (symbols per word, mean word length, share of
repeated lines and of repeated phrases).  A mergeable quantile sketch of each
measure is built per language and source, and a document is an outlier where it
lies far beyond the values usual in its own group, so one cutoff need not fit
both dense prose and tables.  Usual is what lies between the group's lowest and
highest tenth, and the distance of these from the median says how much further a
value may lie.  Most documents have no symbols or repeats at all, which leaves no
such distance; then the limit follows from what the few others hold.
Limits of a group are blended with those of its language, and these with the
limits of all documents, so that a few documents sway them little and a limit
never jumps as a group grows.

NULL texts count as empty.  A NULL language or source is a group of its own.
Documents without words have no measures and aren't outliers.  The caller
decides what fixed rules, if any, apply beside these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowcart.llm.storage import stored

#: Measures whose large values are bad, with the small deviation always allowed.
UPPER = {"symbols_per_word": 0.01, "dup_line_share": 0.01, "repeat_share": 0.01, "mean_word_chars": 0.1}
#: Measures whose small values are bad.
LOWER = {"mean_word_chars": 0.1}
#: Prose repeats a line or phrase now and then: what all but this share of a group stay below is allowed.
RARE = {"dup_line_share": 0.01, "repeat_share": 0.01}
#: Most texts hold no symbols.  Fewer than this share of what the lowest tenth of the others hold are allowed.
FEW_SYMBOLS = 0.5
#: Share of a group's documents below its upper edge, and above its lower one.
EDGE = 0.9
#: Distances from the median to an edge that are still normal beyond the edge.
REACH = 2.0
#: Documents of its own that a group needs to weigh as much as its language.
PRIOR = 200.0

_SPACE = " \t\n\x0b\x0c\r"
_GAP = r"[\x20\x09-\x0D]+"


def _window_keys(words: str, window: int) -> Column:
    """(hash, position) of every run of ``window`` words, sorted, so that equal runs are neighbours."""
    return F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - window, F.lit(0))),
        lambda i: F.struct(F.xxhash64(*[F.get(F.col(words), i + k) for k in range(window)]).alias("h"), i.alias("i"))))


def _repeated_positions(keys: str) -> Column:
    """Positions whose hash a neighbour in the sorted column ``keys`` shares, in order."""
    def twice(x: Column, at: Column) -> Column:
        before, after = F.get(F.col(keys), at - 1)["h"], F.get(F.col(keys), at + 1)["h"]
        return x["h"].eqNullSafe(before) | x["h"].eqNullSafe(after)
    return F.sort_array(F.transform(F.filter(keys, twice), lambda x: x["i"]))


def _covered_words(positions: str, window: int) -> Column:
    """Words inside the windows that start at the sorted ``positions``."""
    state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(positions, state, lambda s, i: F.struct(
        (s["n"] + i + window - F.greatest(i, s["end"])).alias("n"), (i + window).alias("end")))["n"]


def measure(docs: DataFrame, window: int = 3) -> DataFrame:
    """doc_id, lang, source and the counts of every document: n_words,
    word_chars, n_symbols, n_lines (lines with a word), n_dup_lines (those equal
    to an earlier one) and n_repeat_words (words in ``window``-word runs that the
    text holds twice or more, the first one included)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, _SPACE, "")) > 0)
    counted = docs.select(
        "doc_id", "lang", "source", F.array_remove(F.split(text, _GAP), "").alias("_words"), lines.alias("_lines"),
        F.length(F.translate(text, _SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"))
    keyed = counted.select(
        "doc_id", "lang", "source", F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _window_keys("_words", window).alias("_keys"))
    return (keyed.withColumn("_repeats", _repeated_positions("_keys"))
            .withColumn("n_repeat_words", _covered_words("_repeats", window).cast("long"))
            .drop("_keys", "_repeats"))


def _ratios(measured: DataFrame) -> DataFrame:
    words = F.nullif(F.col("n_words"), F.lit(0))
    return (measured.withColumn("symbols_per_word", F.col("n_symbols") / words)
            .withColumn("dup_line_share", F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)))
            .withColumn("repeat_share", F.col("n_repeat_words") / words)
            .withColumn("mean_word_chars", F.col("word_chars") / words))


def _quantile(sketch: str, rank: float) -> Column:
    return F.expr(f"kll_sketch_get_quantile_double({sketch}, {rank}D)")


def _limits(sketches: DataFrame, prefix: str) -> DataFrame:
    """Limits that follow from the sketches of each row, and the number of documents behind them."""
    def beyond(m: str, rank: float, margin: float) -> Column:
        """The limit on the side of the edge at ``rank``."""
        edge = _quantile(m, rank)
        return edge + F.signum(F.lit(rank - 0.5)) * F.greatest(REACH * F.abs(edge - _quantile(m, 0.5)), F.lit(margin))

    found = {f"{m}_max": beyond(m, EDGE, margin) for m, margin in UPPER.items()}
    found |= {f"{m}_min": beyond(m, round(1 - EDGE, 9), margin) for m, margin in LOWER.items()}
    found |= {f"{m}_rare": _quantile(m, 1 - share) + UPPER[m] for m, share in RARE.items()}
    found["few_symbols"] = F.when(F.col("with_symbols") > 0, FEW_SYMBOLS * _quantile("symbols", 0.1))
    kept = [c for c in ("lang", "source", "docs", "with_symbols") if c in sketches.columns]
    return sketches.select(*[F.col(c).alias(f"{prefix}{c}") for c in kept],
                           *[c.alias(f"{prefix}{name}") for name, c in found.items()])


def adaptive_bounds(ratios: DataFrame, where: Column) -> DataFrame:
    """(lang, source, lower and upper bound per measure) from quantile sketches.

    Only documents that meet ``where`` count.  The sketches of each language and
    source are built in a single pass; those of a language, and of all
    documents, come from merging them."""
    sketches = [*UPPER, "symbols"]
    usable = ratios.where(where & (F.col("n_words") > 0)).withColumn(
        "symbols", F.nullif(F.col("symbols_per_word"), F.lit(0.0)))
    sketched = stored(usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"), F.count("symbols").alias("with_symbols"),
        *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in sketches]), "quality-sketches")
    merged = [F.sum(n).alias(n) for n in ("docs", "with_symbols")] + [
        F.expr(f"kll_merge_agg_double({m})").alias(m) for m in sketches]
    wide = (_limits(sketched, "")
            .join(_limits(sketched.groupBy("lang").agg(*merged), "l_"), F.col("lang").eqNullSafe(F.col("l_lang")))
            .join(F.broadcast(_limits(sketched.agg(*merged), "t_")), F.lit(True)))  # the last is one row

    def blended(name: str, weight: str = "docs") -> Column:
        limit = F.coalesce(F.col(f"t_{name}"), F.lit(0.0))
        for level in ("l_", ""):
            n = F.col(f"{level}{weight}")
            limit = (F.coalesce(F.col(f"{level}{name}"), F.lit(0.0)) * n + PRIOR * limit) / (n + PRIOR)
        return limit

    upper = {m: blended(f"{m}_max") for m in UPPER}
    upper |= {m: F.greatest(upper[m], blended(f"{m}_rare")) for m in RARE}
    upper["symbols_per_word"] = F.greatest(upper["symbols_per_word"], blended("few_symbols", "with_symbols"))
    return wide.select("lang", "source", *[c.alias(f"{m}_max") for m, c in upper.items()],
                       *[blended(f"{m}_min").alias(f"{m}_min") for m in LOWER])


def judge(measured: DataFrame, where: Column) -> DataFrame:
    """``measured`` with ``typical``: false for outliers of their group.

    ``where`` says which documents shape the thresholds."""
    ratios = _ratios(measured)
    bounds = adaptive_bounds(ratios, where).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    odd = F.lit(False)
    for m in UPPER:
        odd = odd | F.coalesce(F.col(m) > F.col(f"{m}_max"), F.lit(False))
    for m in LOWER:
        odd = odd | F.coalesce(F.col(m) < F.col(f"{m}_min"), F.lit(False))
    near = ratios["lang"].eqNullSafe(F.col("_lang")) & ratios["source"].eqNullSafe(F.col("_source"))
    return ratios.join(bounds, near, "left").withColumn("typical", ~odd).select(*measured.columns, "typical")
