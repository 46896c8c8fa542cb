"""salesmart: retail sales ETL on Spark.

Raw till exports land as CSV or JSON lines; salesmart loads them into a bronze
table, cleanses and deduplicates them into silver, derives revenue measures,
summarises them into gold tables and reports on data quality. Every operator
is a plain function from DataFrame to DataFrame built on Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole chain.
"""

from salesmart.session import Lakehouse, checkpoint_dir, job_lakehouse

__all__ = ["Lakehouse", "checkpoint_dir", "job_lakehouse"]
