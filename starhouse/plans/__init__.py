"""End-to-end jobs. Each takes a SparkSession and the folder of source tables
(``txn_feed``, ``product_master``, ``master_changes`` as Parquet) and returns
a DataFrame; jobs that write tables put them under the session's checkpoint
folder (see ``starhouse.session``)."""
