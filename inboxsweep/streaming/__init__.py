"""Incremental versions of the ledger, run, profile and summary jobs.

Each stream reads a stored table as a file stream (every new file of the
table is new input), runs with ``trigger(availableNow=True)`` and records its
progress in a checkpoint under the job's output folder, so calling the job
again with the same folder resumes where it stopped.  Micro-batches are
written by ``foreachBatch`` into folders named by batch id, and a folder that
is already committed is kept, so a replayed batch (same input files, same
rows) changes nothing.  Final results equal the
batch jobs over the whole table, whatever the batch boundaries and arrival
order.
"""
