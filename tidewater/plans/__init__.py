"""Jobs: each public function takes (spark, folder) and returns one result DataFrame.

``folder`` holds the landed tables, one ``<name>.parquet`` per table.
"""
