"""Jobs over a folder of the gateway's tables.

Every job is a function ``job(spark, folder)`` returning a DataFrame. Jobs
that change tables also take ``out``: the folder their appended segments,
snapshots and quarantine tables go to (a fresh folder under the session's
checkpoint directory when omitted). The input folder is only read.
"""
