-- The data dictionary with the fleet table each row documents, in DuckDB SQL.
SELECT file, column_name, description, replace(lower(file), ' ', '_') AS table_name FROM data_dictionary
