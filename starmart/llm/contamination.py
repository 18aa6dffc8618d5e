"""Find passages of benchmark items in documents, with DataFrame functions only.

Each item is cut into windows of consecutive words, and each window into shorter
word runs. A document holds a window only if it holds all its runs, so one run is
enough to look for: the rarest in the corpus, which brings the fewest candidates.
The first pass counts the runs, the second joins documents with each window's
rarest one. Where in the window that run stands gives the place the window must
have; places that begin before or end after the document drop out, and the rest
are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.config import checkpoint_root

#: Words in the runs that are joined; windows of fewer words are one run.
RUN_WORDS = 3
#: Windows up to this number (about 40 bytes each) are sent to all tasks; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
#: Java expression for what separates words: all of ASCII but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _runs(words: Column, size: int) -> Column:
    """Hashes of all runs of `size` words; lower() may unite more words than the final comparison does, never fewer."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(*[F.lower(F.get(words, i + k)) for k in range(size)]))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A window is `size` consecutive words of an item; an item with fewer words, but not none,
    is one window. Words are runs of letters and digits, A-Z in lower case. Reads doc_id and
    text, item_id and text; other columns are ignored. Returns one row per document row:
    doc_id, n_words, n_hit (words inside any occurrence of a window) and items (ids, as sorted
    strings, of items with such windows). Null or empty texts have no words; items with a null
    item_id are left out; items that share an id count as one.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    items = (benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), _words(_ascii_lower(F.col("text"))).alias("words"))
             .where(F.size("words") > 0).withColumn("length", F.least(F.lit(size), F.size("words"))))
    split_texts = texts.select("doc_id", _words(F.col("text")).alias("words"))  # its own step, else each run would split the text again
    windows = (items.select("item_id", "length", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
               .groupBy("length", F.slice("words", F.col("start"), F.col("length")).alias("window")).agg(F.sort_array(F.collect_set("item_id")).alias("items")).checkpoint())
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(RUN_WORDS))).distinct().collect()]
    parts = []
    for run in sizes:
        of_size = windows.where(F.least("length", F.lit(RUN_WORDS)) == run)
        runs = of_size.select("window", "length", "items", F.posexplode(_runs(F.col("window"), run)).alias("offset", "run"))
        counts = (split_texts.select(F.explode(_runs(F.col("words"), run)).alias("run"))
                  .join(runs.select("run").distinct(), "run").groupBy("run").agg(F.count("*").alias("n")))
        rarest = (runs.join(counts, "run", "left").groupBy("window", "length")  # a window with a run that no document holds can't occur
                  .agg(F.min_by(F.struct("run", "offset", "items"), F.struct(F.coalesce("n", F.lit(0)), "offset")).alias("r"), F.count("n").alias("known"), F.count("*").alias("all"))
                  .where("known = all").select("window", "length", "r.*").checkpoint())
        places = rarest.select("run", "offset", "length", F.xxhash64("window").alias("id"))
        if rarest.count() <= BROADCAST_WINDOWS:
            places = F.broadcast(places)
        found = (split_texts.select("doc_id", F.size("words").alias("n_words"), F.posexplode(_runs(F.col("words"), run)).alias("place", "run"))
                 .join(places, "run").withColumn("start", F.col("place") - F.col("offset")).where("start >= 0 and start + length <= n_words"))
        parts.append(found.select("doc_id", "start", "id").join(rarest.select(F.xxhash64("window").alias("id"), "window", "items"), "id")
                     .select("doc_id", F.struct("start", "window", "items").alias("hit")))
    if not parts:
        parts = [texts.where("false").select("doc_id", F.expr("named_struct('start', 0, 'window', array(''), 'items', array(''))").alias("hit"))]
    candidates = reduce(DataFrame.union, parts).groupBy("doc_id").agg(F.collect_list("hit").alias("hits"))
    texts = texts.join(candidates, "doc_id", "left")
    words = _words(F.when(F.col("hits").isNull(), F.col("text")).otherwise(_ascii_lower(F.col("text"))))
    hits = F.filter("hits", lambda h: F.slice("words", h["start"] + 1, F.size(h["window"])) == h["window"])
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + F.size(h["window"]) - 1))))
    return (texts.select("doc_id", words.alias("words"), F.coalesce("hits", F.expr("slice(array(named_struct('start', 0, 'window', array(''), 'items', array(''))), 1, 0)")).alias("hits"))
            .select("doc_id", F.size("words").cast("bigint").alias("n_words"), hits.alias("hits"))
            .select("doc_id", "n_words", F.size(covered).cast("bigint").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items")))
