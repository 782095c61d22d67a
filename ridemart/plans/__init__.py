"""Jobs and reports built from the operators.

Every public query function takes ``(spark, tables_dir)`` - the folder that
holds the feed tables - and returns a DataFrame.  Jobs that store results
take an explicit output root; the query functions give them a fresh folder
under the session's shared folder.
"""
