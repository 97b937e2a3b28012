SELECT source_key, facility_id, facility_name, location.*, employee_count,
       len(services) AS service_count, lab_count, len(accreditations) AS accreditation_count,
       snapshot_date
FROM bronze
