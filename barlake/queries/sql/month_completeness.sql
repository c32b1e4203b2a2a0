SELECT ticker, exchange, year, month, slot_minutes,
       day(last_day(min(ts))) * 1440 // slot_minutes AS expected_slots,
       count(DISTINCT (day(ts), (hour(ts) * 60 + minute(ts)) // slot_minutes)) AS present_slots,
       expected_slots - present_slots AS missing_slots,
       missing_slots = 0 AND last_day(min(ts)) < DATE '2024-03-10' AS is_complete
FROM (SELECT *, unnest([1, 60, 1440]) AS slot_minutes FROM stored_bars)
GROUP BY ticker, exchange, year, month, slot_minutes
