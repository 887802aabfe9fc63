{{anomalies.open_anomalies}}
