SELECT range_end, requests, responses FROM charts WHERE preset = '1d'
