"""Reading shipment data and writing results.

* ``tables``      Parquet tables under a data folder
* ``log_text``    raw tab-separated log lines: classify, land, quarantine
* ``csv_files``   headerless comma-separated outputs that keep text exactly
"""

from shipflow.sources.tables import read_table, shipment_log
from shipflow.sources.csv_files import read_count_file, write_csv

__all__ = [
    "read_table", "shipment_log",
    
    "read_count_file", "write_csv",
]
