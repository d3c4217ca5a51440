WITH records AS (FROM ($judged_feed) WHERE encodable)
FROM ($encoded_files)
