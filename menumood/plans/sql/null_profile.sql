SELECT column_name, null_count FROM {{null_counts}} WHERE null_count > 0
