"""tessera: batch analytics for text corpora, edge lists and record files on Apache Spark.

The library turns raw lines of files into typed tables and runs TF-IDF scoring,
PageRank and grouped reports over them as lazy DataFrame plans.

Layout:
  functions/  column expressions (tokens, number parsing, fixed-width fields)
  sources/    line readers and parsers (corpus, edges, trees, stations, saved results)
  operators/  DataFrame -> DataFrame operators (text, graph, trees, stations, ordering)
  plans/      whole jobs over a folder of tables (reports, TF-IDF and PageRank jobs)
  streaming/  Structured Streaming jobs that keep counts up to date
"""

__version__ = "0.1.0"
