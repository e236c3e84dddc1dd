SELECT * FROM interleaved_readings
