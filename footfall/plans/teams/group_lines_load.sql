SELECT *, field_count >= 7 AS complete FROM group_rows
