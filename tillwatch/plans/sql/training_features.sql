SELECT * FROM $client_features
