"""Whole jobs: each public function takes a session and the folder of source tables.

A job reads its inputs with ``read_source(spark, root, name)``, runs the
operators of ``lakeledger.operators`` and, where the job's product is a stored
table, writes it under a fresh folder inside ``spark.checkpoint.dir`` and
returns what it reads back.
"""
