"""Bank operators: DataFrame in, DataFrame out."""
