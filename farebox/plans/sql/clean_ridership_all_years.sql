SELECT *, CAST(year("timestamp") AS INTEGER) AS year FROM cleaned_all_years
