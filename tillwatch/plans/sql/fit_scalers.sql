SELECT * FROM $client_scalers
