"""Paid orders: conversion funnels and revenue attribution to advisory teams."""
