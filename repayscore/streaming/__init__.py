"""Structured Streaming jobs over installments and landing files.

Every job checkpoints its progress; results are written per micro-batch into
versioned folders (``<table>/batch=<id>``) and a batch is recorded in a
commit table only after its outputs are written. A batch replayed after a
failure overwrites its own folder with identical content, so restarts never
count a row twice.
"""
