"""A Merkle manifest of a dataset: a root digest that commits to every document, and an inclusion proof for each.

Each source has a Merkle tree over its documents in ``doc_id`` order. A top-level tree over the sources' subroots gives
the root. While a level has more than one node, each run of ``arity`` siblings (the last may be shorter) is hashed into
a parent: the SHA-256 of their concatenated hex digests.

Leaf positions are computed with bitmap rank queries. A position maps to a tile, which is a subtree of a few levels, and
to a slot in that tile. One shuffle groups the nodes by tile, each tile hashes its levels, and the tile roots become the
input of the next tier. This distributes a source of any size across the cluster without shuffling any text, and proofs
are assembled from the tiles on demand.
"""

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm.bitmap_rank import with_ranks
from careatlas.operators.joins import skew_aware_join
from careatlas.operators.ordering import with_positions
from careatlas.sources.files import Files
from careatlas.sources.workspace import materialize, materialize_with_metrics

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARS = 64
_PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class TreeShape:
    """The tree's branching factor and the number of levels per tile. ``tile_levels`` does not affect any digest."""

    arity: int = 3
    tile_levels: int = 6

    def __post_init__(self):
        if self.arity < 2 or self.tile_levels < 1:
            raise ValueError(
                f"A run needs at least two nodes and a tile at least one level: {self}"
            )

    @property
    def slots(self) -> int:
        return self.arity**self.tile_levels


def leaf_digest() -> Column:
    """Return the SHA-256 of the ``LEAF_FIELDS``, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in LEAF_FIELDS)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root by hashing ``leaf`` with the sibling digests in its ``proof``, level by level."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root``, its ``leaves`` with their ``digest`` and ``position``, and the ``tiles`` above them."""

    root: str | None
    shape: TreeShape
    leaves: DataFrame
    tiles: DataFrame

    def proofs(self) -> DataFrame:
        """Return each document's ``doc_id``, ``source``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level, from leaf to root, holding the ``left`` and ``right`` sibling digests.
        """
        return _select_proof_columns(_with_proofs(self.leaves, self.tiles, self.shape))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs``, returning its ``proofs`` columns, the recomputed ``folded_root`` and ``verified``.

        Rows are matched to leaves on ``doc_id``, null-safely. If several leaves share the id, the first with the same
        digest is used, falling back to the first overall. A row with an unknown id gets null proof columns and fails
        verification. Deleted rows are not detected here; use ``differences`` against a new manifest to find them.
        """
        first_leaf = F.min(F.struct("tree", "position", "digest"))
        leaves_by_id = self.leaves.groupBy(F.struct("doc_id").alias("id")).agg(
            first_leaf.alias("place"), F.count("*").alias("n")
        )
        leaves_by_id, max_leaves_per_id = materialize_with_metrics(
            leaves_by_id, F.max("n")
        )
        doc_digests = _with_leaf_digests(docs).select(
            "serial", "doc_id", "digest", F.struct("doc_id").alias("id")
        )
        joined = skew_aware_join(doc_digests, leaves_by_id, ["id"], spread_by="serial")
        if (max_leaves_per_id or 0) > 1:
            leaves_by_digest = self.leaves.groupBy("digest").agg(
                first_leaf.alias("own_place")
            )
            joined = skew_aware_join(
                materialize(joined), leaves_by_digest, ["digest"], spread_by="serial"
            )
            joined = joined.withColumn("place", F.coalesce("own_place", "place"))
        with_leaves = materialize(
            joined.select("serial", "doc_id", F.col("digest").alias("shown"), "place.*")
        )
        with_proofs = _with_proofs(
            with_leaves, self.tiles, self.shape, spread_by="serial"
        )
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("shown"), F.col("proof"))
        )
        is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        return _select_proof_columns(
            with_roots, "folded_root", is_verified.alias("verified")
        )

    def updated(self, docs: DataFrame, removed: DataFrame | None = None) -> "Manifest":
        """Return a new manifest with ``docs`` upserted, replacing all rows with their ids, and ``removed`` ids deleted.

        The result equals a full rebuild, but only the texts in ``docs`` are read. ``removed`` needs only ``doc_id``.
        Ids are matched null-safely, and unknown or duplicate ids delete nothing extra. If an id is in both inputs, its
        rows in ``docs`` are kept. Rows of ``docs`` are handled as in ``build_manifest``.
        """
        new_leaves = _with_leaf_digests(docs).drop("serial")
        id_dfs = (
            df.select(F.col("doc_id").cast("bigint"))
            for df in (new_leaves, removed)
            if df is not None
        )
        stale_ids = reduce(DataFrame.union, id_dfs).select(
            F.struct("doc_id").alias("id"), F.lit(True).alias("gone")
        )
        flagged = skew_aware_join(
            self.leaves.withColumn("id", F.struct("doc_id")),
            stale_ids.distinct(),
            ["id"],
            spread_by="position",
        )
        leaves = (
            flagged.filter(F.isnull("gone"))
            .select(*new_leaves.columns)
            .union(new_leaves)
        )
        return _build_manifest_from_leaves(
            materialize(leaves.withColumn("serial", F.monotonically_increasing_id())),
            self.shape,
        )

    def differences(self, newer: "Manifest") -> DataFrame:
        """Return each ``source`` and ``doc_id`` whose rows differ in the ``newer`` manifest, without reading any text.

        ``n_lost`` counts rows only in this manifest and ``n_gained`` rows only in ``newer``, including duplicates.
        ``change`` is ``added`` if none are lost, ``removed`` if none are gained, and ``changed`` otherwise. Ids and
        sources are compared null-safely. Tiles are compared first, so only the leaves of changed tiles are shuffled.
        """
        tiles, leaves = [], []
        for sign, manifest in ((-1, self), (1, newer)):
            content_hash = F.sha2(
                F.coalesce(F.array_join(F.get("runs", 0), ""), "subroot"), 256
            )
            tiles.append(
                manifest.tiles.select(
                    "tree",
                    F.col("position").alias("tile"),
                    content_hash.alias("content"),
                )
            )
            tile_index = _integer_divide(F.col("position"), manifest.shape.slots)
            leaves.append(
                manifest.leaves.withColumns({"tile": tile_index, "sign": F.lit(sign)})
            )
        unmatched_tiles = (
            DataFrame.union(*tiles)
            .groupBy("tree", "tile", "content")
            .count()
            .filter(F.col("count") == 1)
        )
        changed_tiles = materialize(unmatched_tiles.select("tree", "tile").distinct())
        candidate_leaves = skew_aware_join(
            DataFrame.unionByName(*leaves),
            changed_tiles,
            changed_tiles.columns,
            spread_by="position",
            how="inner",
        )

        net_count = F.col("balance")
        net_counts = (
            candidate_leaves.groupBy("tree", "doc_id", "digest")
            .agg(F.sum("sign").alias("balance"))
            .filter(net_count != 0)
        )
        change_counts = net_counts.groupBy(_source_from_tree(), "doc_id").agg(
            F.sum(F.greatest(-net_count, F.lit(0))).alias("n_lost"),
            F.sum(F.greatest(net_count, F.lit(0))).alias("n_gained"),
        )
        change_type = (
            F.when(F.col("n_lost") == 0, "added")
            .when(F.col("n_gained") == 0, "removed")
            .otherwise("changed")
        )
        return change_counts.withColumn("change", change_type)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. ``manifest.json``, which holds the root, is written last."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.tiles.write.parquet(f"{path}/tiles")
        metadata = {"root": self.root, "shape": asdict(self.shape)}
        Files(self.leaves.sparkSession, path).write_json(
            f"{path}/manifest.json", metadata
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, root: str | None = None
    ) -> "Manifest":
        """Load a manifest whose proofs are verified against a trusted ``root``, by default the one in ``manifest.json``.

        The root stored in the tiles is ignored, since anyone who can tamper with the documents could also rebuild them.
        """
        metadata = Files(spark, path).read_json(f"{path}/manifest.json")
        root = metadata["root"] if root is None else root
        leaves, tiles = (
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "tiles")
        )
        return cls(
            root,
            TreeShape(**metadata["shape"]),
            leaves,
            tiles.withColumn("root", F.lit(root).cast("string")),
        )


def build_manifest(docs: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
    """Build a manifest with one leaf per row of ``docs``, which must have the ``LEAF_FIELDS`` columns.

    Sources are sorted by their UTF-8 bytes, with the null source first. Within a source, null ids sort first and ties
    are broken by digest; duplicate rows each get their own leaf. Null and empty fields hash differently. If a source
    has a single leaf, that leaf is its subroot, and if there is a single subroot, it is the root.
    Texts are never truncated, other columns are ignored, and an empty input has no leaves and no root.
    """
    return _build_manifest_from_leaves(_with_leaf_digests(docs), shape)


def _build_manifest_from_leaves(leaf_digests: DataFrame, shape: TreeShape) -> Manifest:
    ranked = with_ranks(leaf_digests, "tree", ties=["digest", "serial"]).drop("serial")
    leaves, max_width, n_sources = materialize_with_metrics(
        ranked, F.max("width"), F.count_if(F.col("position") == 0)
    )
    *lower_tiers, subroots = _build_tiers(leaves, max_width or 0, shape)

    sources = with_positions(
        subroots.select(F.col("tree").alias("below"), "digest"),
        ["below"],
        [],
        "position",
    )
    sources = sources.withColumns(
        {"tree": F.lit(""), "width": F.lit(n_sources).cast("bigint")}
    )
    *upper_tiers, root_tile = _build_tiers(sources, n_sources, shape)

    def propagate_proofs(tiles: DataFrame, tiers: list[DataFrame]) -> DataFrame:
        return reduce(
            lambda parents, nodes: _with_proofs(nodes, parents, shape),
            reversed(tiers),
            tiles,
        )

    root_with_proof = root_tile.withColumns(
        {"proof": F.array().cast(_PROOF_TYPE), "root": F.col("digest")}
    )
    source_proofs = propagate_proofs(root_with_proof, [sources, *upper_tiers]).select(
        "below", "proof", "digest", "root"
    )
    tiles = propagate_proofs(
        subroots.join(source_proofs.toDF("tree", "proof", "subroot", "root"), "tree"),
        lower_tiers,
    )
    tiles, root = materialize_with_metrics(tiles.drop("width", "digest"), F.max("root"))
    return Manifest(root, shape, leaves.drop("width"), tiles)


def _with_leaf_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's ``digest`` and ``tree``, a non-null key for its source that preserves the sort order."""
    tree_key = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    )
    columns = (
        F.monotonically_increasing_id(),
        F.col("doc_id").cast("bigint"),
        tree_key,
        leaf_digest(),
    )
    return materialize(docs.select(*columns).toDF("serial", "doc_id", "tree", "digest"))


def _source_from_tree() -> Column:
    return F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias("source")


def _select_proof_columns(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    leaf = F.col("digest").alias("leaf")
    return df.select(
        "doc_id",
        _source_from_tree(),
        "position",
        leaf,
        "subroot",
        "root",
        "proof",
        *extra_columns,
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _build_tiers(nodes: DataFrame, max_width: int, shape: TreeShape) -> list[DataFrame]:
    """Build tiers of tiles bottom-up from ``nodes`` until every tree is reduced to a single tile."""
    tiers = []
    while not tiers or max_width > 1:
        nodes = materialize(_build_tiles(nodes, shape))
        max_width = -(-max_width // shape.slots)
        tiers.append(nodes)
    return tiers


def _build_tiles(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Hash each tile's nodes into one digest, keeping each level's concatenated sibling digests in ``runs``."""
    slot_entry = F.struct((F.col("position") % shape.slots).cast("int"), "digest")
    tiles = nodes.groupBy(
        "tree", "width", _integer_divide(F.col("position"), shape.slots).alias("tile")
    ).agg(F.map_from_entries(F.collect_list(slot_entry)).alias("by_slot"))
    slots = F.sequence(F.lit(0), F.size("by_slot") - 1)
    tiles = tiles.withColumn(
        "digests", F.transform(slots, lambda slot: F.col("by_slot")[slot])
    )

    def concat_siblings(start: Column) -> Column:
        return F.concat_ws(
            "", *(F.get("digests", start + offset) for offset in range(shape.arity))
        )

    runs = F.transform(
        F.sequence(F.lit(0), F.size("digests") - 1, F.lit(shape.arity)), concat_siblings
    )
    level_columns = [f"runs_{level}" for level in range(shape.tile_levels)]
    for level, name in enumerate(level_columns):
        # Check the width of the whole level: while it has multiple nodes, even a tile's only node is hashed again.
        tiles = tiles.withColumn(
            name, F.when(F.col("width") > shape.arity**level, runs)
        )
        tiles = tiles.withColumn(
            "digests",
            F.coalesce(F.transform(name, lambda run: F.sha2(run, 256)), "digests"),
        )
    return tiles.select(
        "tree",
        F.col("tile").alias("position"),
        _integer_divide(F.col("width") + shape.slots - 1, shape.slots).alias("width"),
        F.col("digests")[0].alias("digest"),
        F.array_compact(F.array(*level_columns)).alias("runs"),
    )


def _with_proofs(
    nodes: DataFrame, tiles: DataFrame, shape: TreeShape, spread_by: str | None = None
) -> DataFrame:
    """Add the parent tile's root columns and a ``proof``: the node's steps within the tile, then the tile's own proof.

    If nodes can be heavily duplicated, set ``spread_by`` to a column that distributes their rows in a skew-aware join.
    """
    root_columns = [name for name in ("subroot", "root") if name in tiles.columns]
    parents = tiles.select(
        "tree",
        F.col("position").alias("tile"),
        F.struct("runs", "proof").alias("above"),
        *root_columns,
    )
    join_keys = ["tree", "tile"]
    keyed_nodes = nodes.withColumn(
        "tile", _integer_divide(F.col("position"), shape.slots)
    )
    joined = (
        skew_aware_join(keyed_nodes, parents, join_keys, spread_by=spread_by)
        if spread_by
        else keyed_nodes.join(parents, join_keys)
    )

    def build_proof_step(level: int) -> Column:
        node_index = _integer_divide(
            F.col("position") % shape.slots, shape.arity**level
        )
        run = F.get(
            F.get("above.runs", level),
            _integer_divide(node_index, shape.arity).cast("int"),
        )
        left_chars = (node_index % shape.arity * _DIGEST_CHARS).cast("int")
        return F.struct(
            F.left(run, left_chars).alias("left"),
            F.substr(run, left_chars + _DIGEST_CHARS + 1).alias("right"),
        )

    steps = F.slice(
        F.array(*map(build_proof_step, range(shape.tile_levels))),
        1,
        F.array_size("above.runs"),
    )
    return joined.select(
        *nodes.columns, F.concat(steps, "above.proof").alias("proof"), *root_columns
    )
