"""Built-in jobs that run on a folder of Parquet source tables.

Each job takes ``(spark, data_dir)``, processes the full tables with the library's defaults and returns a DataFrame.
Unless a job specifies a study, its cohort is the devices in all studies. Jobs write any output to a new folder
under the shared checkpoint directory; call the underlying class or function to choose a permanent location.
Jobs that return only fitted statistics or counts clean up their temporary files on return.
"""
