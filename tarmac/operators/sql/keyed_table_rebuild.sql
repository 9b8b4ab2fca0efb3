-- needs: check_primary_keys
SELECT table_name, passed AS key_ok, passed AS replaced, total_rows AS row_count FROM check_primary_keys
