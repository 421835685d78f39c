"""Named jobs over the feed tables.  Each public function takes the session
and the folder holding the tables (`<dir>/<table>.parquet`) and returns a
DataFrame; optional keyword arguments carry the job's parameters."""
