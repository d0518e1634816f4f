"""A Merkle tree over the records of a dataset, with a proof for every record.

Records are leaves, in order within their group; every two neighbours are hashed together, level by
level, up to the group's root, and the groups' roots likewise up to the root of the dataset. A node
without a neighbour is hashed alone.

Only every eighth level is kept. A proof needs the nodes in between too: those of one aligned subtree
are made again from its stored descendants, their siblings are handed out, and they are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyframe.llm.numbering import numbered
from studyframe.sources.tables import new_output_dir, write_parquet

#: Of so many levels one is kept, so a subtree that is made again has 2**LEVELS leaves at most.
LEVELS = 8
PROOF = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column | str) -> Column:
    """The SHA-256 of a record: each value as its UTF-8 length, a colon and the value, or ``-`` if it is null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """The SHA-256 of a proof's siblings, level by level from the leaf."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)),
                       lambda i: F.sha2(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256))


def _subtrees(level: DataFrame) -> DataFrame:
    """The aligned subtrees over the nodes of a stored level, with all nodes in between as ``interior``, lowest first."""
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    trees = (level.groupBy("group", F.shiftright("position", LEVELS).alias("tree"))
             .agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("members")))
    return trees.withColumn("interior", F.aggregate(
        F.array_repeat(F.lit(0), F.least(F.lit(LEVELS), height)), F.array(F.col("members.digest")),
        lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1))))))


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The kept levels, from ``leaves`` (``group``, ``position``, ``size``, ``digest``, ``row``) to one node per group."""
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 1
    while most > 1:
        roots = _subtrees(levels[-1]).select(
            "group", F.col("tree").alias("position"), F.shiftright(F.col("size") + (1 << LEVELS) - 1, LEVELS).alias("size"),
            F.element_at("interior", -1)[0].alias("digest"), F.lit(None).cast("string").alias("row"))
        levels.append(write_parquet(roots, new_output_dir(leaves.sparkSession, "merkle-level")))
        most = -(-most // (1 << LEVELS))
    return levels


def _with_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the proof that leads to what ``above`` (``group``, ``position``, ``proof``, ``roots``) says of their group."""
    for level in reversed(levels[:-1]):
        trees = _subtrees(level).join(above.select("group", F.col("position").alias("tree"), F.col("proof").alias("further"), "roots"),
                                      ["group", "tree"])

        def steps(member: Column) -> Column:
            def step(nodes: Column, height: Column) -> Column:
                at = F.call_function("shiftright", (member["position"] % (1 << LEVELS)).cast("int"), height)
                left = at % 2 == 0
                return F.struct(F.when(left, "").otherwise(F.get(nodes, at - 1)).alias("before"),
                                F.when(left, F.coalesce(F.get(nodes, at + 1), F.lit(""))).otherwise("").alias("after"))

            return F.concat(F.transform(F.slice("interior", 1, F.size("interior") - 1), step), F.col("further")).cast(PROOF)

        above = trees.select("group", "roots", F.explode(F.transform("members", lambda m: F.struct(
            m["position"].alias("position"), m["digest"].alias("digest"), m["row"].alias("row"), steps(m).alias("proof")))).alias("m")
        ).select("group", "m.*", "roots")
    if len(levels) == 1:
        return levels[0].join(above.select("group", "position", "proof", "roots"), ["group", "position"])
    return above


def with_proofs(records: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``records`` with ``subroot`` (of their group), ``root`` (of all) and ``proof``, which replace columns of these names.

    Leaves follow one another by ``order`` within their group, and groups by name, both with null first;
    rows equal in ``order`` follow by ``digest``, and repeated rows are leaves of their own. A proof has a
    step for each level, with the digests ``before`` and ``after`` the node (empty where there is none).
    ``digest`` must not be null. The rows travel through the tree, so they should be short: digests
    and keys, not texts. Columns must be of types that can be sorted.
    """
    records = records.drop("subroot", "root", "proof")
    named = records.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
                           F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("row"))
    groups = _stored_levels(numbered(named, "group", ["order", "digest"]).drop("order"))
    tops = groups[-1].select(F.lit("all").alias("group"), F.col("group").alias("row"), "digest")
    whole = _stored_levels(numbered(tops, "group", ["row"]))
    root = whole[-1].select("group", "position", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("roots"))
    above = _with_proofs(whole, root).select(
        F.col("row").alias("group"), F.lit(0).cast("long").alias("position"), "proof",
        F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"))
    above = write_parquet(above, new_output_dir(records.sparkSession, "merkle-groups"))
    return _with_proofs(groups, above).select("row.*", "roots.*", "proof")
