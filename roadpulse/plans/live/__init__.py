"""Jobs that run the live-feed consumers.

Each job processes new data and exits; run it on a schedule with the same ``output``. If ``feed`` is
set, the job streams from that folder. Otherwise it replays the stored table's new rows in
micro-batches; ``batches`` defaults to three, or more for larger tables. An ``output`` is bound to
the source of its first run.
"""
