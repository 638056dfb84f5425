"""strata: order pipelines on Spark, from raw Bronze feeds to Silver history and Gold marts.

Operators live in ``strata.operators`` (cleansing, history, marks, marts,
quality, health), connectors in ``strata.sources``, streaming landings in
``strata.streaming``, and ready-made jobs in ``strata.plans``. Importing the
package starts nothing.
"""

__version__ = "0.1.0"
