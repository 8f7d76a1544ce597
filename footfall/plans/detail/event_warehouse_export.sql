SELECT *, CAST(event_time AS DATE) AS event_date FROM event_history
