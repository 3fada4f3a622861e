"""Exact TF-IDF over a vocabulary of any size.

Documents are rows of ``(doc_id, counts)``, where ``counts`` is ``arrays.count_items`` of their
terms. A term's weight is ``count * (ln((1 + N) / (1 + df)) + 1)``, and each document vector is
L2-normalized. Functions that accept ``group_cols`` treat each group as a separate corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    inline_outer,
    lit,
    log,
    posexplode_outer,
    repeat,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from topicmill.functions import arrays, text
from topicmill.plans.joins import fits_broadcast, lookup_join, prepare_lookup
from topicmill.plans.ordering import number_rows
from topicmill.plans.workspace import materialize_with_count, run_concurrently
from topicmill.sources.sinks import write_lines, write_table


def count_terms(line: Column | str) -> Column:
    """Build the ``counts`` column for a line of text."""
    return arrays.count_items(text.terms(line)).alias("counts")


def n_occurrences() -> Column:
    """Return the total number of term occurrences in a document."""
    return aggregate("counts.n", lit(0).cast("long"), lambda acc, n: acc + n)


def term_counts(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``counts`` into ``term`` and ``tf``; ``keep_empty`` gives empty documents a null term."""
    other_cols = [name for name in docs.columns if name != "counts"]
    # Filter after exploding so that Spark does not recompute the counts to check their size.
    rows = docs.select(*other_cols, inline_outer("counts").alias("term", "tf"))
    return rows if keep_empty else rows.filter(col("term").isNotNull())


def vocabulary(docs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each ``term`` with its document frequency ``df`` and total ``n_occurrences``."""
    return (
        term_counts(docs.select(*group_cols, "counts"))
        .groupBy(*group_cols, "term")
        .agg(count("*").alias("df"), F.sum("tf").alias("n_occurrences"))
    )


def idf(n_docs: Column, doc_freq: Column) -> Column:
    """Compute the smoothed IDF, which is at least 1 so that no term gets zero weight."""
    return log((1 + n_docs) / (1 + doc_freq)) + 1


def fit(docs: DataFrame, group_cols: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed documents and a table of each ``term`` with its ``df`` and ``idf``."""
    docs, n_docs = materialize_with_count(docs)
    terms = vocabulary(docs, group_cols)
    if group_cols:
        terms = terms.join(
            docs.groupBy(*group_cols).agg(count("*").alias("n_docs")), list(group_cols)
        )
    else:
        terms = terms.withColumn("n_docs", lit(n_docs).cast("long"))
    return docs, terms.select(
        *group_cols, "term", "df", idf(col("n_docs"), col("df")).alias("idf")
    )


def number_terms(terms: DataFrame, order_by: Sequence[str] = ("term",)) -> DataFrame:
    """Add a consecutive, zero-based ``term_id``, in code point order by default."""
    return number_rows(terms, order_by, "term_id")


def weights(docs: DataFrame, idf_table: DataFrame) -> DataFrame:
    """Return ``tf`` and the L2-normalized ``weight`` for each document and in-vocabulary ``term``."""
    idf_table = prepare_lookup(idf_table)
    # Shuffling whole documents is cheaper than shuffling their exploded terms.
    rows = term_counts(
        docs.repartition("doc_id") if fits_broadcast(idf_table) else docs
    )
    raw_weight = col("tf") * col("idf")
    norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("doc_id")))
    matched = lookup_join(rows, idf_table, ["term"], uses="df")
    return matched.select(*rows.columns, (raw_weight / norm).alias("weight"))


def vectors(
    docs: DataFrame, idf_table: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace ``counts`` with a sparse vector of ``features`` (ascending term IDs) and ``values``.

    ``idf_table`` must include ``term_id``. Documents with no known terms get two empty arrays.
    """
    raw_weight = col("tf") * col("idf")
    entry = when(col("term_id").isNotNull(), struct("term_id", raw_weight.alias("raw")))
    other_cols = [name for name in docs.columns if name != "counts"]
    return (
        lookup_join(
            term_counts(docs, keep_empty=True),
            idf_table,
            [*group_cols, "term"],
            "left",
            uses="df",
        )
        .groupBy(*other_cols)
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            sqrt(F.sum(raw_weight * raw_weight)).alias("length"),
        )
        .select(
            *other_cols,
            col("entries.term_id").alias("features"),
            transform("entries.raw", lambda weight: weight / col("length")).alias(
                "values"
            ),
        )
    )


def fit_vectors(
    docs: DataFrame, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Fit TF-IDF and return the indexed vocabulary and the document vectors."""
    docs, idf_table = fit(docs, group_cols)
    terms = number_terms(idf_table, [*group_cols, "term"])
    return terms, vectors(docs, terms, group_cols)


def export(docs: DataFrame, out_dir: str) -> list[DataFrame]:
    """Write the ``fit_vectors`` output as ``vocabulary`` and ``weights`` tables and return them."""
    terms, doc_vectors = fit_vectors(docs)
    return run_concurrently(
        docs.sparkSession,
        lambda: write_table(terms, f"{out_dir}/vocabulary"),
        lambda: write_table(doc_vectors, f"{out_dir}/weights"),
    )


def export_dense(terms: DataFrame, doc_vectors: DataFrame, out_dir: str) -> None:
    """Write the dense matrix as plain text, for tools that support no other format.

    ``terms.txt`` has one line per column, and ``matrix.txt`` one line per document in ID order.
    """

    def pad_zeros(prev_id: Column, next_id: Column | int) -> Column:
        return repeat(
            lit("0.0 "), (next_id - coalesce(prev_id, lit(-1)) - 1).cast("int")
        )

    def format_entry(term_id: Column, index: Column) -> Column:
        weight = get("values", index).cast("string")
        return concat(pad_zeros(get("features", index - 1), term_id), weight, lit(" "))

    entries_text = array_join(transform("features", format_entry), "")
    line = concat(entries_text, pad_zeros(array_max("features"), terms.count()))
    write_lines(terms.orderBy("term_id"), "term", f"{out_dir}/terms.txt")
    write_lines(doc_vectors.orderBy("doc_id"), line, f"{out_dir}/matrix.txt")


def shape(docs: DataFrame) -> DataFrame:
    """Return one row summarizing the dimensions and nonzero entries of the document-term matrix."""
    cells = docs.select(posexplode_outer("counts").alias("position", "entry"))
    term_stats = cells.groupBy(col("entry.item").alias("term")).agg(
        count("*").alias("n_cells"),
        F.sum("entry.n").alias("n"),
        count_if(coalesce("position", lit(0)) == 0).alias("n_first"),
    )

    def sum_or_zero(value: Column | str) -> Column:
        return coalesce(F.sum(value), lit(0))

    is_term = col("term").isNotNull()
    return term_stats.agg(
        sum_or_zero("n_first").alias("n_lines"),
        sum_or_zero(when(~is_term, col("n_cells"))).alias("n_termless"),
        count("term").alias("n_terms"),
        sum_or_zero("n").alias("n_occurrences"),
        sum_or_zero(when(is_term, col("n_cells"))).alias("n_nonzero"),
    )
