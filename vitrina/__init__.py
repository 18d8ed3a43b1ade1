"""vitrina: Spark jobs that build the tables behind six analytics dashboards.

The subjects are test-tube sales, insurance income and audience, a cardiac
sample, an online game, a property market and conference talks.  Every job is
a composition of DataFrame operators (``vitrina.operators``) over raw tables
read by ``vitrina.sources``; per-subject jobs live in ``vitrina.plans`` and the
incremental and streaming variants in ``vitrina.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
