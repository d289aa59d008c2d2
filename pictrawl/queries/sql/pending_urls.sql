WITH {{manifests}},
{{judged_downloads}},
{{pending}}
SELECT * FROM pending
