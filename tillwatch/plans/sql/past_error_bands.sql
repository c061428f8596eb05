SELECT * FROM $error_bands
