"""Higher-education domain logic: transformations from source DataFrames to result DataFrames."""
