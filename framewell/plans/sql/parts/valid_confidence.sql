(NOT isnan(confidence) AND confidence BETWEEN 0 AND 1)
