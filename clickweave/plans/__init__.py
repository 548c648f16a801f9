"""Reports over the event tables, each a function of ``(spark, data_dir)``.

``session_reports``  gap-session labels, tables, medians, quantiles and bands
``product_reports``  product visits, dwell time, rankings and transitions
``event_reports``    cleaning, quality profiles, audiences, approximate stats
``export_reports``   CSV export lines, per-day exports, day-by-day stitching, feed lateness
``stream_reports``   tables kept current from the event feed
``sql_forms``        the four main jobs as single SQL statements
"""
