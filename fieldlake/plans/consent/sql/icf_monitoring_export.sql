{{consent.icf_monitoring}}
