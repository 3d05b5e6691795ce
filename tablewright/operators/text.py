"""Corpus operators: token tables, vocabularies, TF-IDF, sequence encoding, edit distances.

Tokens are exploded into long ``(doc, pos, token)`` tables and joined with
dictionary tables (stop words, lemmas, vocabularies) that are broadcast after
their size is checked; per-document arrays are rebuilt only where a job
returns them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordering import ordered_positions
from tablewright.operators.relational import broadcast_if_small


def token_table(docs: DataFrame, doc_id: str, tokens: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """Long form (doc_id, keep..., pos, token) of a token array column."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return docs.select(doc_id, *keep, F.posexplode(t).alias("pos", "token"))


def lexicon_words(lexicon: DataFrame, kind: str) -> DataFrame:
    """Trimmed, lower-cased distinct sources of one lexicon kind (e.g. stop words)."""
    return lexicon.where(F.col("kind") == kind).select(F.lower(F.trim("source")).alias("token")).distinct()


def lemma_table(lexicon: DataFrame) -> DataFrame:
    """Inflected form (trimmed, lower-cased) to lemma; several lemmas: alphabetically first."""
    return (lexicon.where(F.col("kind") == "lemma")
            .groupBy(F.lower(F.trim("source")).alias("token")).agg(F.min("target").alias("lemma")))


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    return tokens.join(broadcast_if_small(stop_words.select("token")), "token", "left_anti")


def regroup_tokens(tokens: DataFrame, doc_id: str, value: str = "token", pos: str = "pos") -> DataFrame:
    """Per-document array of ``value`` in ``pos`` order (documents are bounded by their text)."""
    agg = tokens.groupBy(doc_id).agg(F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"),
                                                                           F.col(value).alias("v")))).alias("_a"))
    return agg.select(doc_id, F.transform("_a", lambda x: x["v"]).alias(value + "s"))


def term_counts(tokens: DataFrame, doc_id: str, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per (doc, token) first, then per token (and keys): n and n_docs."""
    per_doc = tokens.groupBy(doc_id, *keys, "token").agg(F.count("*").alias("_c"))
    return per_doc.groupBy(*keys, "token").agg(F.sum("_c").alias("n"), F.count("*").alias("n_docs"))


def tfidf(terms: DataFrame, doc_id: str, min_df: int = 5, n_docs: int | None = None,
          df_source: DataFrame | None = None) -> DataFrame:
    """L2-normalised count x (ln((1 + N) / (1 + df)) + 1) per (doc, term) for terms with df >= min_df.

    ``df_source`` (default: ``terms``) gives N and df, so test documents can be
    weighted with train statistics.
    """
    src = terms if df_source is None else df_source
    n = n_docs if n_docs is not None else src.select(doc_id).distinct().count()
    dfs = src.select(doc_id, "token").distinct().groupBy("token").agg(F.count("*").alias("_df")) \
        .where(F.col("_df") >= min_df)
    tf = terms.groupBy(doc_id, "token").agg(F.count("*").alias("_tf"))
    raw = tf.join(dfs, "token").withColumn(
        "_raw", F.col("_tf") * (F.ln(F.lit(1.0 + n) / (F.col("_df") + 1)) + 1))
    per_doc = Window.partitionBy(doc_id)  # one document's terms
    return raw.select(doc_id, "token", (F.col("_raw") / F.sqrt(F.sum(F.col("_raw") ** 2).over(per_doc)))
                      .alias("weight"))


def count_ordered_vocabulary(tokens: DataFrame, min_count_exclusive: int = 1, first_id: int = 2) -> DataFrame:
    """Tokens with count > ``min_count_exclusive``, ids from ``first_id`` by count desc then token.

    Dense ids need a global order; it is computed with range buckets, not a
    single-partition window.
    """
    counts = tokens.groupBy("token").agg(F.count("*").alias("count")).where(F.col("count") > min_count_exclusive)
    pos = ordered_positions(counts, [F.col("count").desc(), F.col("token")])
    return pos.select("token", (F.col("position") + first_id - 1).cast("int").alias("id"), "count")


def deletion_variants(word: Column | str, max_deletions: int = 2) -> Column:
    """The word and every string made by deleting up to two of its characters."""
    w = F.col(word) if isinstance(word, str) else word

    def drop_one(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
                           lambda i: F.concat(F.substring(s, 1, i - 1), F.substr(s, i + 1, F.length(s))))

    one = drop_one(w)
    out = F.concat(F.array(w), one)
    if max_deletions >= 2:
        out = F.concat(out, F.flatten(F.transform(one, drop_one)))
    return F.array_distinct(out)


def damerau_levenshtein(a: str, b: str) -> int:
    """Edit distance with insertions, deletions, substitutions and adjacent transpositions
    (unrestricted: edits may touch a transposed pair)."""
    inf = len(a) + len(b)
    h = [[inf] * (len(b) + 2) for _ in range(len(a) + 2)]
    for i in range(len(a) + 1):
        h[i + 1][1] = i
    for j in range(len(b) + 1):
        h[1][j + 1] = j
    last_row: dict[str, int] = {}
    for i in range(1, len(a) + 1):
        last_col = 0
        for j in range(1, len(b) + 1):
            i1, j1 = last_row.get(b[j - 1], 0), last_col
            cost = 1
            if a[i - 1] == b[j - 1]:
                cost, last_col = 0, j
            h[i + 1][j + 1] = min(h[i][j] + cost, h[i + 1][j] + 1, h[i][j + 1] + 1,
                                  h[i1][j1] + (i - i1 - 1) + 1 + (j - j1 - 1))
        last_row[a[i - 1]] = i
    return h[len(a) + 1][len(b) + 1]


def indel_replace_cost(a: str, b: str) -> int:
    """Edit cost with insert 1, delete 1 and replace 2: len(a) + len(b) - 2 LCS(a, b)."""
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return len(a) + len(b) - 2 * prev[-1]


def _edit_measures(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    edits = [damerau_levenshtein(x, y) for x, y in zip(a, b)]
    costs = [indel_replace_cost(x, y) for x, y in zip(a, b)]
    return pd.DataFrame({"edits": edits, "cost": costs})


def edit_measures(a: Column | str, b: Column | str) -> Column:
    """Per pair, in Arrow batches: (Damerau-Levenshtein edits, weighted 1/1/2 cost)."""
    return F.pandas_udf(_edit_measures, "struct<edits:int,cost:int>")(a, b)
