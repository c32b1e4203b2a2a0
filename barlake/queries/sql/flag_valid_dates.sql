SELECT request_id, field, date_text, real_date IS NOT NULL AS is_valid FROM request_dates
