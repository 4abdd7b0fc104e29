"""Asset-registry analytics on Spark.

Operators work on any entity table (one row per device) and its event tables
(inspections, orders, alterations, incidents). They are plain functions from
DataFrame to DataFrame, so they compose with ``df.transform``. Jobs in
``hoistline.plans`` bind them to a folder of Parquet tables.
"""

from hoistline.session import build_session, run_dir, work_dir

__all__ = ["build_session", "run_dir", "work_dir"]
