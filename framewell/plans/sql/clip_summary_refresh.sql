SELECT $summary_columns FROM ($redone_catalog) GROUP BY ALL
