-- The float `exact`, rounded to four decimals by way of its decimal text.
format('{:.4f}', exact::DOUBLE)::DOUBLE
