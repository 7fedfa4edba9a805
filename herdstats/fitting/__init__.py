"""Model fitting: posterior modes with Laplace standard errors, for many studies and variants at once.

Spark aggregates the field data to one small row per herd and partitions the rows into shards of bounded size
(``shards``). A single-shard study is fitted in one task. Larger studies use the same Newton iterations
(``newton``), with Spark summing the per-shard contributions at each step.
"""
