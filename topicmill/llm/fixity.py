"""Auditing replicas of a web archive with Merkle trees.

The leaves of a replica's tree are its records. The levels above are increasingly wide offset
ranges, then files, hash buckets of files and the root; each node hashes its children in order.
Equal roots prove the replicas equal. Otherwise only mismatched branches are traversed to locate the
damaged records.

A record's path is the hash of its file name followed by its offset, in hexadecimal. Each ancestor
is identified by a prefix of that path, so the trees of all replicas have the same shape.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    left,
    lit,
    lower,
    lpad,
    md5,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from topicmill.llm import warc
from topicmill.plans.joins import lookup_join, materialize_with_size
from topicmill.plans.workspace import materialize

FILE_DIGITS, OFFSET_DIGITS = 32, 12
# Path prefix length at each level: the root, two levels of file buckets, a file, 16 MiB and
# 64 KiB offset ranges, and a record.
LEVEL_DIGITS = (0, 2, 4, *(FILE_DIGITS + digits for digits in (0, 6, 8, OFFSET_DIGITS)))


def build_merkle_trees(records: DataFrame) -> list[DataFrame]:
    """Build a Merkle tree per replica and return one DataFrame per level, roots first.

    ``records`` is the output of ``warc.read_records`` plus a ``replica`` column. Every node has a
    ``replica``, a ``path`` and a ``sha256``; leaves also carry their record's metadata.
    """
    path = concat(md5("file"), lpad(F.hex("offset"), OFFSET_DIGITS, "0"))
    metadata_cols = ["replica", "file", "offset", "length", "is_intact", "url"]
    leaves = materialize(
        records.select(*metadata_cols, unhex("sha256").alias("sha256"))
    )
    levels = [leaves.withColumns({"path": path, "sha256": lower(F.hex("sha256"))})]
    children = sort_array(collect_set(concat("path", "sha256")))
    for digits in LEVEL_DIGITS[-2::-1]:
        parents = levels[0].groupBy("replica", left("path", lit(digits)))
        hashed = parents.agg(sha2(array_join(children, ""), 256))
        levels.insert(0, materialize(hashed.toDF("replica", "path", "sha256")))
    return levels


def _find_mismatched_paths(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return, as ``parent``, the paths whose node differs or is missing in any replica."""
    all_match = (count_distinct("replica") == n_replicas) & (
        F.min("sha256") == F.max("sha256")
    )
    compared = nodes.groupBy(col("path").alias("parent")).agg(all_match.alias("agree"))
    return compared.filter("not agree").select("parent")


def find_suspect_leaves(levels: Sequence[DataFrame], n_replicas: int) -> DataFrame:
    """Return the leaves in the narrowest mismatched ranges.

    Matching branches are pruned, so their descendants are neither compared nor shuffled.
    """
    nodes = levels[0]
    for digits, child_level in zip(LEVEL_DIGITS, levels[1:]):
        parents, n_bytes = materialize_with_size(
            _find_mismatched_paths(nodes, n_replicas)
        )
        if not n_bytes:
            return levels[-1].limit(0)
        children = child_level.withColumn("parent", left("path", lit(digits)))
        nodes = lookup_join(children, parents, ["parent"], "left_semi").drop("parent")
    return nodes


def _with_trusted_copy(places: DataFrame) -> DataFrame:
    """Add a ``trusted`` column: an intact copy chosen by plurality vote, or null on a tie."""
    votes = "size(filter(intact, other -> other.sha256 = copy.sha256))"
    top_voted = "filter(intact, (copy, place) -> votes[place] = array_max(votes))"
    return (
        places.withColumn("intact", expr("filter(copies, copy -> copy.is_intact)"))
        .withColumn("votes", expr(f"transform(intact, copy -> {votes})"))
        .withColumn("leaders", expr(top_voted))
        .withColumn(
            "trusted", expr("if(size(leaders) = array_max(votes), leaders[0], null)")
        )
    )


def locate_damage(levels: Sequence[DataFrame], replicas: Sequence[str]) -> DataFrame:
    """Compute the findings of ``audit_replicas`` from prebuilt Merkle trees."""
    copy = struct("replica", "sha256", "length", "is_intact", "url")
    locations = (
        find_suspect_leaves(levels, len(replicas))
        .groupBy("file", "offset")
        .agg(sort_array(collect_set(copy)).alias("copies"))
        .transform(_with_trusted_copy)
        .withColumn("replica", explode(array(*map(lit, replicas))))
        .withColumn(
            "own", expr("get(filter(copies, copy -> copy.replica = replica), 0)")
        )
    )
    actual, trusted = col("own"), col("trusted")
    is_minority = 2 * size("copies") < len(replicas)
    status = (
        when(actual.isNull(), when(trusted.isNotNull() & ~is_minority, "missing"))
        .when(~actual["is_intact"], "unreadable")
        .when(is_minority, "extra")
        .when(trusted.isNull(), "disputed")
        .when(actual["sha256"] != trusted["sha256"], "altered")
    )
    repair_source = when(trusted["replica"] != col("replica"), trusted)
    return locations.select(
        "replica",
        "file",
        "offset",
        coalesce(actual["length"], trusted["length"]).alias("length"),
        status.alias("status"),
        coalesce(trusted["url"], actual["url"]).alias("url"),
        actual["sha256"].alias("found_sha256"),
        repair_source["sha256"].alias("expected_sha256"),
        repair_source["replica"].alias("repair_from"),
    ).filter("status is not null")


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Compare two or more archive directories, keyed by replica name, and report differences.

    Each finding has the ``replica``, ``file``, ``offset``, ``length`` and ``url``, the found and
    expected digests, the replica to ``repair_from``, and a ``status``:

    - ``unreadable``: the bytes are not an intact record, or the file is empty;
    - ``altered``: the record is intact but differs from the most common version;
    - ``disputed``: intact versions tie, so none can be trusted;
    - ``missing``: the replica lacks a record that at least half of the replicas have;
    - ``extra``: fewer than half of the replicas have a record at this offset.

    Records are compared by offset, so inserted or deleted bytes flag the rest of their file.
    Identical replicas, including empty ones, produce no rows. Duplicate records, records without
    a target or content, and records of any size are audited like all others.
    """
    if len(replicas) < 2:
        raise ValueError("an audit needs at least two replicas")
    scans = (
        warc.read_records(spark, directory, payloads=False).withColumn(
            "replica", lit(name)
        )
        for name, directory in replicas.items()
    )
    return locate_damage(
        build_merkle_trees(reduce(DataFrame.union, scans)), list(replicas)
    )
