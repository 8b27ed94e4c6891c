"""Distributed training with Spark aggregations, for sites too large for a single task.

Rows, fits and splits are all DataFrames, and all fits of all large sites share the same passes:
one ``groupBy(fit, node, input, bin)`` per tree level. Only the aggregates reach Python, which
applies the same rules as single-task training, so both paths produce the same model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    isnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    rint,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daybeam.models.examples import INPUTS, Examples
from daybeam.models.regressor import PARAMETER_TYPE, Regressor
from daybeam.models.scoring import MODEL_SCHEMA, PARAMETERS, build_model_table
from daybeam.models.settings import Learner
from daybeam.models.trees import (
    Trees,
    find_best_splits,
    compute_bin_edge_ranks,
    is_sampled,
    sample_split_features,
    compute_quantisation_steps,
)
from daybeam.operators.summaries import (
    VALUE,
    lookup_values_at_ranks,
    compute_exact_median,
    rank_distinct_values,
)
from daybeam.runtime import (
    ScratchTables,
    broadcast_if_small,
    resolve_output_dir,
    materialise,
)
from daybeam.schema import (
    FOLD_COL,
    HELD_OUT_COL,
    HISTORY_ROW_COUNT_COL,
    LEARNER_COL,
    ROW_INDEX_COL,
    SITE,
    TARGET,
)
from daybeam.sources.tables import append

# Fits with the same training rows share a subset ID, so their statistics are computed once.
FIT, SUBSET = "fit", "subset"
_PLAN_SCHEMA = pa.schema(
    {
        FIT: pa.int64(),
        PARAMETERS: PARAMETER_TYPE,
        "count": pa.int64(),
        "trees": pa.int32(),
        "split_unit": pa.float64(),
        "leaf_unit": pa.float64(),
        "ranks": pa.list_(pa.list_(pa.int64())),
    }
)
# Nodes use heap numbering: the root is 1, and the children of node n are 2n and 2n + 1.
_SPLIT_SCHEMA = f"{FIT} long, node long, input long, cut long, gain double"
_NODE_SCHEMA = f"{_SPLIT_SCHEMA}, step double, tree int"


def fit_by_aggregates(examples: Examples, fits: DataFrame) -> DataFrame:
    """Train `fits` and return the model table. Every example must belong to a training fold."""
    subset_keys = [SITE, HELD_OUT_COL, HISTORY_ROW_COUNT_COL]
    width = len(examples.inputs) + 1
    fits = materialise(
        fits.select(*subset_keys, LEARNER_COL, monotonically_increasing_id().alias(FIT))
    )
    fits = materialise(
        fits.withColumn(SUBSET, F.min(FIT).over(Window.partitionBy(subset_keys)))
    )
    fit_count, linear_count = fits.agg(
        count(FIT), count_if(col(f"{LEARNER_COL}.kind") == "linear")
    ).first()
    maybe_broadcast = partial(broadcast_if_small, count=fit_count)

    rows = _training_rows(examples, maybe_broadcast(fits.where(f"{FIT} = {SUBSET}")))
    medians = materialise(_medians(rows, width))
    rows = rows.join(maybe_broadcast(medians), SUBSET)
    rows = rows.withColumn(
        "values", zip_with("values", "median", lambda x, m: coalesce(x, m))
    )
    statistics = fits.join(
        medians.join(_moments(rows, bool(linear_count)), SUBSET), SUBSET, "left"
    )
    plans = statistics.mapInArrow(
        partial(_plan_fits, width), from_arrow_schema(_PLAN_SCHEMA)
    )
    plans = materialise(fits.join(plans, FIT))

    tree_plans = plans.where("trees > 0")
    bin_edges = materialise(_compute_bin_edges(rows, tree_plans, width))
    initial_state = tree_plans.select(FIT, SUBSET, f"{PARAMETERS}.intercept").join(
        bin_edges, FIT
    )
    # Scale the broadcast size estimate: a row of bin edges is as large as about 1,000 narrow rows.
    binned = rows.join(
        broadcast_if_small(initial_state, 1000 * fit_count), SUBSET
    ).select(
        FIT,
        ROW_INDEX_COL,
        zip_with(F.slice("values", 1, width - 1), "borders", _bin_index).alias("bins"),
        (element_at("values", -1) - col("intercept")).alias("residual"),
    )
    nodes = _grow_trees(
        binned, maybe_broadcast(tree_plans.drop(PARAMETERS, "ranks")), width - 1
    )
    plans_by_fit = plans.drop("ranks").join(bin_edges, FIT, "left").groupBy(FIT)
    return plans_by_fit.cogroup(nodes.groupBy(FIT)).applyInArrow(
        _assemble_model, MODEL_SCHEMA
    )


def _training_rows(examples: Examples, subsets: DataFrame) -> DataFrame:
    """Select each subset's rows, with inputs (null if non-finite) and target packed in `values`."""
    is_training_row = (col(FOLD_COL) != col(HELD_OUT_COL)) & (F.abs(TARGET) < np.inf)
    is_training_row &= isnull(HISTORY_ROW_COUNT_COL) | (
        col(ROW_INDEX_COL) < col(HISTORY_ROW_COUNT_COL)
    )
    inputs = transform(INPUTS, lambda x: when(F.abs(x) < np.inf, x.cast("double")))
    values = array_append(inputs, col(TARGET)).alias("values")
    return (
        examples.rows.join(subsets, SITE)
        .where(is_training_row)
        .select(SUBSET, ROW_INDEX_COL, values)
    )


def _explode_inputs(rows: DataFrame) -> DataFrame:
    return rows.select("*", posexplode("values").alias("input", VALUE))


def _collect_by_input(column: str, width: int, default: Column) -> Column:
    """Aggregate `column` into an array ordered by input index, filling gaps with `default`."""
    value_by_index = map_from_entries(collect_list(struct("input", column)))
    indices = sequence(lit(0), lit(width - 1))
    return transform(
        indices, lambda index: coalesce(value_by_index[index], default)
    ).alias(column)


def _medians(rows: DataFrame, width: int) -> DataFrame:
    medians = compute_exact_median(_explode_inputs(rows), [SUBSET, "input"], VALUE)
    return medians.groupBy(SUBSET).agg(_collect_by_input("median", width, lit(0.0)))


def _moments(rows: DataFrame, include_cross_terms: bool) -> DataFrame:
    """Compute each subset's moment matrix as `cells`: the upper triangle, or only the diagonal."""
    values = _explode_inputs(rows)
    other_indices = (
        sequence(col("input"), size("values") - 1)
        if include_cross_terms
        else array("input")
    )
    centred, other_centred = (
        get("values", index) - get("median", index) for index in ("input", "other")
    )
    cells = (
        values.withColumn("other", explode(other_indices))
        .groupBy(SUBSET, "input", "other")
        .agg(
            count(VALUE).alias("count"),
            avg(centred).alias("shift"),
            avg(centred * other_centred).alias("square"),
            array(F.min(VALUE), F.max(VALUE)).alias("extremes"),
        )
    )
    cell = struct(cells.drop(SUBSET).columns)
    return cells.groupBy(SUBSET).agg(sort_array(collect_list(cell)).alias("cells"))


def _plan_fits(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each fit's initial model (without trees) and the settings needed to grow its trees."""
    for fit in (fit for batch in batches for fit in batch.to_pylist()):
        learner = Learner(**fit[LEARNER_COL])
        first_moments = np.zeros(width)
        second_moments = np.zeros((width, width))
        row_count, min_max = 0, [0]
        for cell in fit["cells"] or ():
            i, j, row_count, first_moments[i], second_moments[i, j], min_max = (
                cell.values()
            )
            second_moments[j, i] = second_moments[i, j]
        median = np.array(fit["median"] or first_moments)
        model = Regressor.from_moments(
            learner, row_count, median, first_moments, second_moments
        )
        # The target's cell comes last, so `min_max` now holds the target range.
        quantisation_steps = compute_quantisation_steps(
            learner, np.abs(np.subtract(min_max, model.intercept)).max()
        )
        tree_count = learner.tree_count * bool(row_count)
        ranks = compute_bin_edge_ranks(learner, row_count, width - 1)
        plan = (
            fit[FIT],
            model.parameters(),
            row_count,
            tree_count,
            *quantisation_steps,
            ranks.tolist(),
        )
        yield pa.record_batch([[value] for value in plan], schema=_PLAN_SCHEMA)


def _compute_bin_edges(rows: DataFrame, plans: DataFrame, width: int) -> DataFrame:
    """Compute bin edges per fit and input: between all distinct values if few, else by rank."""
    keys = [SUBSET, "input"]
    bins = col(f"{LEARNER_COL}.bins")
    values = materialise(
        rank_distinct_values(
            _explode_inputs(rows).where(col("input") < width - 1), keys
        )
    )
    inputs = plans.select(
        FIT, SUBSET, bins, posexplode("ranks").alias("input", "ranks")
    )
    inputs = inputs.join(values.groupBy(keys).agg(count(VALUE).alias("distinct")), keys)
    low_cardinality = inputs.where("distinct <= bins").join(
        values.where("first_rank > 0"), keys
    )
    high_cardinality = inputs.where("distinct > bins").select(
        FIT, *keys, explode("ranks").alias("above")
    )
    edge_ranks = high_cardinality.union(
        low_cardinality.select(FIT, *keys, "first_rank")
    )
    neighbour_ranks = edge_ranks.withColumn(
        "rank", explode(array(col("above") - 1, "above"))
    )
    neighbours = lookup_values_at_ranks(values, neighbour_ranks, keys).groupBy(
        FIT, "input", "above"
    )
    midpoints = neighbours.agg(avg(VALUE).alias("at"))
    bin_edges = midpoints.groupBy(FIT, "input").agg(
        sort_array(collect_set("at")).alias("borders")
    )
    return bin_edges.groupBy(FIT).agg(_collect_by_input("borders", width - 1, array()))


def _bin_index(value: Column, borders: Column) -> Column:
    """Return the number of bin edges below `value`, using binary search."""

    def search_step(acc: Column, step: Column) -> Column:
        return when(get(borders, acc + step - 1) < value, acc + step).otherwise(acc)

    steps = lit([1 << bit for bit in reversed(range(10))])
    return aggregate(steps, lit(0), search_step).cast("short")


def _grow_trees(rows: DataFrame, plans: DataFrame, inputs: int) -> DataFrame:
    """Grow all trees and return their nodes. Rows and updated residuals are written once per tree."""
    spark = rows.sparkSession
    learner = col(LEARNER_COL)
    scratch = ScratchTables()
    nodes_dir = resolve_output_dir(spark)
    is_absolute_loss = learner["loss"] == "absolute"
    spark.createDataFrame([], _NODE_SCHEMA).limit(0).write.parquet(nodes_dir)
    max_exprs = (
        F.max("trees"),
        F.max(learner["depth"]),
        F.max(col("trees") * is_absolute_loss.cast("int")),
    )
    max_trees, max_depth, trees_with_medians = plans.agg(*max_exprs).first()
    residual = col("residual")
    gradient = coalesce(rint(residual / col("split_unit")), signum(residual)).cast(
        "long"
    )

    for tree in range(max_trees or 0):
        rows = scratch.advance(rows)
        sampled = is_sampled(
            col(ROW_INDEX_COL), learner["seed"], tree, learner["row_share"]
        )
        node_rows = rows.join(plans.where(col("trees") > tree), FIT).withColumns(
            {"node": lit(1).cast("long"), "sampled": sampled, "gradient": gradient}
        )
        nodes = []
        for level in range(max_depth):
            splits = scratch.write(
                _find_level_splits(node_rows, plans, inputs, tree, level)
            )
            if not (split_count := splits.count()):
                break
            nodes.append(splits)
            node_rows = _route_to_children(
                node_rows, broadcast_if_small(splits, split_count)
            )
        leaves = scratch.write(
            _compute_leaf_values(node_rows, plans, tree < trees_with_medians)
        )
        tree_nodes = append([*nodes, leaves]).withColumn("tree", lit(tree))
        tree_nodes.hint("rebalance").write.mode("append").parquet(nodes_dir)

        residual_update = when(learner["kind"] == "boosted", col("step")).otherwise(0.0)
        node_rows = node_rows.join(
            broadcast_if_small(leaves, leaves.count()), [FIT, "node"]
        )
        rows = node_rows.withColumn("residual", residual - residual_update).select(
            rows.columns
        )
    scratch.release()
    return spark.read.schema(_NODE_SCHEMA).parquet(nodes_dir)


def _find_level_splits(
    node_rows: DataFrame, plans: DataFrame, inputs: int, tree: int, level: int
) -> DataFrame:
    """Return the best split of each node at `level`, if its gain exceeds ``min_gain``."""
    is_splittable = (col("node") >= 1 << level) & (col(f"{LEARNER_COL}.depth") > level)
    exploded_bins = node_rows.where(is_splittable & col("sampled")).select(
        "*", posexplode("bins")
    )
    agg_exprs = count("gradient").alias("rows"), F.sum("gradient").alias("total")
    histograms = exploded_bins.groupBy(FIT, "node", "pos", "col").agg(*agg_exprs)
    cells = collect_list(array("pos", "col", "rows", "total")).alias("cells")
    nodes = histograms.groupBy(FIT, "node").agg(cells).join(plans, FIT)
    return nodes.mapInArrow(partial(_choose_splits, inputs, tree, level), _SPLIT_SCHEMA)


def _choose_splits(
    inputs: int, tree: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = []
        for node, cells in zip(batch.drop_columns("cells").to_pylist(), batch["cells"]):
            learner = Learner(**node[LEARNER_COL])
            gradient_scale = node["split_unit"] or 1
            features, bins, *bin_stats = (
                cells.values.flatten().to_numpy().reshape(-1, 4).T
            )
            histograms = np.zeros((2, inputs, learner.bins), np.int64)
            histograms[:, features, bins] = bin_stats
            candidate_mask = sample_split_features(learner, tree, inputs)[level].repeat(
                learner.bins
            )
            cumulative_sums = histograms.cumsum(axis=2).reshape(2, 1, -1)
            [best_cell], [gain], *_ = find_best_splits(
                learner, node["count"], candidate_mask, *cumulative_sums
            )
            if (gain := gain * gradient_scale * gradient_scale) > learner.min_gain:
                splits.append(
                    (node[FIT], node["node"], *divmod(best_cell, learner.bins), gain)
                )
        if splits:
            yield pa.record_batch(
                list(zip(*splits)), [FIT, "node", "input", "cut", "gain"]
            )


def _route_to_children(node_rows: DataFrame, splits: DataFrame) -> DataFrame:
    goes_right = get("bins", col("input").cast("int")) > col("cut")
    next_node = coalesce(2 * col("node") + goes_right.cast("int"), "node")
    with_splits = node_rows.join(splits, [FIT, "node"], "left")
    return with_splits.withColumn("node", next_node).select(node_rows.columns)


def _compute_leaf_values(
    node_rows: DataFrame, plans: DataFrame, with_medians: bool
) -> DataFrame:
    """Compute leaf values (`step`): the tree weight times the regularised mean or median residual."""
    keys = [FIT, "node"]
    learner = col(LEARNER_COL)
    quantisation_step = col("leaf_unit")
    quantised = when(
        col("sampled"), rint(col("residual") / quantisation_step).cast("long")
    ).otherwise(0)
    leaves = node_rows.groupBy(keys).agg(
        count_if("sampled").alias("n"), F.sum(quantised).alias("sum")
    )
    leaf_value = (
        col("sum")
        * quantisation_step
        / greatest(col("n") + learner["l2_penalty"], lit(1))
    )
    if with_medians:
        absolute_loss_rows = node_rows.where(
            col("sampled") & (learner["loss"] == "absolute")
        )
        leaves = leaves.join(
            compute_exact_median(absolute_loss_rows, keys, "residual"), keys, "left"
        )
        leaf_value = coalesce("median", leaf_value)
    tree_weight = when(learner["kind"] == "boosted", learner["learning_rate"])
    leaf_value = tree_weight.otherwise(1 / col("trees")) * leaf_value
    return leaves.join(plans, FIT).select(*keys, leaf_value.alias("step"))


def _assemble_model(plan: pa.Table, nodes: pa.Table) -> pa.Table:
    """Assemble one fit's model. In level order, a tree's kth split has children 2k - 1 and 2k."""
    [fit], model = plan.to_pylist(), Regressor.from_parameters(plan[PARAMETERS][0])
    if len(nodes):
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        is_split = nodes["cut"].is_valid().to_numpy()
        tree, node, feature, split_bin, leaf_value, gain = (
            nodes[name].fill_null(0).to_numpy()
            for name in ("tree", "node", "input", "cut", "step", "gain")
        )
        threshold = np.full(len(nodes), np.inf)
        threshold[is_split] = [
            fit["borders"][i][j] for i, j in zip(feature[is_split], split_bin[is_split])
        ]
        left_child = np.where(
            is_split, tree + 2 * is_split.cumsum() - 1, np.arange(len(nodes))
        )
        roots = np.flatnonzero(node == 1)
        model = model.with_trees(
            Trees.of(roots, feature, threshold, left_child, leaf_value, gain)
        )
    return build_model_table([(fit, model)])
