SELECT arrival_date, i94port, arrivals FROM daily
