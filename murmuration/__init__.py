"""murmuration: Spark jobs that find automated and coordinated accounts in social-media posts.

Sub-packages:

- ``sources``: readers of the input tables, current-post reduction, CSV export parsing, sinks.
- ``functions``: column expressions for text, features, time parts and sentiment.
- ``operators``: DataFrame operators (profiles, distributions, statistics, terms,
  models, accounts, follow graph, content similarity and communities).
- ``plans``: whole jobs that chain operators and write their result tables.
- ``streaming``: incremental and streaming versions of the post jobs.
"""
