SELECT device_id, device_type, os, browser, platform, browser_major, brand, model, language, CAST(NULL AS VARCHAR) AS name
FROM dim_device
