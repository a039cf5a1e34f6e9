"""Drop lines that many documents repeat, keeping one copy of each.

Lines are exploded with their position and compared by a normalised key.  A
key found in enough documents stays only in the document with the largest
id.  Only hashes and positions are shuffled to find the lines to drop; each
text then moves once, to meet its own list of dropped positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.common import SPACE_CHARS, digest_pair, lower_ascii, stored


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Return ``row`` (the input row, its text without the dropped lines),
    ``n_lines`` (before dropping) and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased.  Keys shorter than ``min_chars`` code points never count.
    Null and empty texts have one empty line and stay as they are.  Rows
    without an id are kept whole and count as no document.  Rows that share
    an id count as one document.  A text whose lines all go becomes empty.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    lines = F.split(F.coalesce(F.col("row.text"), F.lit("")), "\n", -1)
    exploded = rows.where("id is not null").select("id", "version", F.posexplode(lines).alias("pos", "line"))
    keyed = exploded.withColumn("line", F.btrim("line", F.lit(SPACE_CHARS))).where(F.char_length("line") >= min_chars)
    found = stored(keyed.select("id", "version", "pos", *digest_pair(lower_ascii(F.col("line")))), "line-keys")

    # Stored, so that the join below can split the rows of a line that very many documents hold.
    common = stored(found.groupBy("key_a", "key_b").agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("owner"))
                    .where(F.col("n_docs") >= min_docs).drop("n_docs"), "common-lines")
    dropped = (found.join(common, ["key_a", "key_b"]).where(F.col("id") != F.col("owner"))
               .groupBy("id", "version").agg(F.collect_set("pos").alias("gone")))

    joined = rows.join(dropped, ["id", "version"], "left").withColumn("lines", lines)
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.array_join(F.transform(left, lambda i: F.col("lines")[i]), "\n")
    return joined.select(
        F.when(F.col("gone").isNull(), F.col("row")).otherwise(F.col("row").withField("text", text)).alias("row"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
