SELECT left(trim(location.zip, :spaces), 5) AS zip_code, list((facility, name)) AS facilities
FROM latest
WHERE zip_code <> ''
GROUP BY ALL
