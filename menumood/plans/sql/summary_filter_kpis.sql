FROM {{filter_kpis}}
