SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS records,
       count(*) FILTER (reason = 'facility_id_does_not_start_with_FAC') AS bad_ids,
       count(*) FILTER (reason = 'facility_name_blank_after_trim') AS bad_names,
       count(*) FILTER (reason = 'employee_count_negative_or_null') AS bad_employee_counts,
       count(reason) / count(*) AS reject_rate
FROM records
GROUP BY window_start
