"""What a PageRank run keeps of its rounds."""

from tessera.operators.graph import prepare_links, run_pagerank


def test_rounds_before_the_previous_one_are_let_go(spark):
    ring = spark.createDataFrame([(str(i), str((i + 1) % 5)) for i in range(5)], "src string, dst string")
    prepared, seen = prepare_links(ring), []

    def store(k, ranks):
        seen.append(k)
        return ranks.checkpoint()

    k, last, previous = run_pagerank(prepared, prepared.initial_ranks(), 3, store=store)
    assert (k, seen) == (3, [1, 2, 3]) and last.count() == previous.count() == 5
