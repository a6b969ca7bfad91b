"""Streaming jobs.

Readings can arrive days late or be revised, and neither case may lose data. A watermark would drop
those records, and Spark's state store would have to retain every reading ever seen. These jobs
therefore keep state in date-partitioned tables, and each batch recomputes only the affected dates.
"""
