SELECT * EXCLUDE (file_name, line_text, status)
FROM $classified_lines
WHERE status = 'accepted'
