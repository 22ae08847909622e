"""funnelscope: marketplace funnel analytics on Spark.

The library turns a retailer's catalog, daily stock, marketplace funnel,
landed product-card pages and sales ledger into the weekly outlier report
(items whose click-through or conversion rate is far below the overall or
group baseline) and the analytics around it.  Every job is a lazy Spark
DataFrame plan; nothing is collected on the driver except a handful of
scalars (a period end date, a baseline row count).
"""

__version__ = "0.1.0"
