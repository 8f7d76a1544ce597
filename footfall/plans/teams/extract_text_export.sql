SELECT '2024-05-10' AS folder_name, line_text FROM group_status_lines
