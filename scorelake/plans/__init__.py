"""End-to-end jobs. Each query function takes ``(spark, data_dir)``, reads the raw tables from
``data_dir`` and returns a DataFrame; jobs that publish tables write them under
:func:`scorelake.config.output_path`."""
