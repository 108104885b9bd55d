SELECT * EXCLUDE (file_name) FROM $accepted_consultation_lines
