import random

from pyspark.sql.functions import col, lit

from farelake.operators import graph
from farelake.schemas import INT, TEXT, columns
from farelake.sources.folders import Folder
from farelake.sources.scratch import Scratch
from tests.support import make_df, values


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def test_connected_components_converges_quickly_on_chains_hubs_and_cycles(
    spark, monkeypatch
):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *[(n, n + 1) for n in range(300)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2500, spoke) for spoke in range(2000, 2600)],
        *[(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)],
        *[(9000, 9000), (1, 0), (1, 0)],
    ]
    iterations, are_stars = [], graph._are_stars
    monkeypatch.setattr(
        graph, "_are_stars", lambda df: iterations.append(1) or are_stars(df)
    )
    edges_df = make_df(
        spark, columns(a=INT, b=INT), [{"a": a, "b": b} for a, b in edges]
    )
    with Scratch() as scratch:
        actual = values(graph.connected_components(edges_df, "a", "b", scratch))
    assert actual == reference_components(edges)
    assert len(iterations) <= 12


def test_min_labels_propagate_along_paths_of_any_length_within_each_graph(spark):
    edges = [("x", n, n + 1, 1) for n in range(12)] + [
        ("x", 0, 12, 50),
        ("x", 12, 3, 0),
    ]
    edges += [("y", 0, 12, 50), ("y", 5, 6, 1), ("y", 12, 13, None)]
    schema = columns(graph=TEXT, node=INT, target=INT, cost=INT)
    edges_df = make_df(spark, schema, [dict(zip(schema.names, edge)) for edge in edges])
    seeds_df = edges_df.select("graph", lit(0).alias("node"), lit(0).alias("label"))
    labels_df = graph.propagate_min_labels(
        seeds_df, edges_df, ["graph"], col("label") + col("cost")
    )
    assert values(labels_df) == [
        *[("x", n, n) for n in range(13)],
        ("y", 0, 0),
        ("y", 12, 50),
    ]


def test_label_propagation_skips_converged_graphs_and_keeps_only_final_checkpoint(
    spark, monkeypatch
):
    edges = [("long", n, n + 1) for n in range(5)] + [
        (f"short{n}", 0, 1) for n in range(40)
    ]
    schema = columns(graph=TEXT, node=INT, target=INT)
    edges_df = make_df(spark, schema, [dict(zip(schema.names, edge)) for edge in edges])
    seeds_df = edges_df.select("graph", lit(0).alias("node"), lit(0).alias("label"))
    row_counts, next_pass = [], graph._next_pass

    def next_pass_spy(*args):
        df = next_pass(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(graph, "_next_pass", next_pass_spy)
    checkpoint_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    initial_count = len(checkpoint_dir.names())
    assert (
        graph.propagate_min_labels(
            seeds_df, edges_df, ["graph"], col("label") + 1
        ).count()
        == 86
    )
    assert row_counts == [41, 82, 83, 5, 4, 5, 6, 6]
    assert len(checkpoint_dir.names()) == initial_count + 1
